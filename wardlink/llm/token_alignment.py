"""Align the tokens of two tokenizers over the same bytes, and count which tokens meet.

Both tokenizers cut a text's bytes; where both cut at the same place, a group ends.
Long texts are handled in ranges of bytes. What a range knows is a fragment: tokens
before its first shared cut, whose group may have begun earlier, the closed groups,
and tokens after its last shared cut. Joining neighbouring fragments closes what
lies between them, and it does not matter which neighbours are joined first, so a
very long document is put together by many tasks in a few rounds.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.near_duplicates import save

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters in a range of a long text, and fragments joined at a time.
RANGE, FAN_IN = 32_768, 16
#: Characters aligned at a time, and words whose groups are remembered.
BATCH, REMEMBERED = 1_000_000, 300_000
#: Id pairs whose counts every task may hold; more are joined by a shuffle.
MOST_SHARED = 2_000_000
#: Words begin with a space after another character than white space, which both tokenizers always cut there.
WORD_START, WHITE_BEFORE_SPACE = re.compile(r"(?<=\S) "), re.compile(r"\s ")
EMPTY = np.empty(0, np.int64)


@dataclass
class Tokens:
    """Ids of consecutive tokens and the byte offsets where they end."""

    ids: np.ndarray
    ends: np.ndarray

    def __getitem__(self, part: slice) -> Tokens:
        return Tokens(self.ids[part], self.ends[part])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NO_TOKENS = Tokens(EMPTY, EMPTY)


class Vocabulary:
    """Each token's bytes by its id, and which bytes ever stand side by side within a token."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.joined = np.zeros((256, 256), bool)
        for token in tokens:
            for a, b in zip(token, token[1:]):
                self.joined[a, b] = True
        if self.joined[0x21:0x80, 0x20].any():
            raise ValueError("tokens must not reach from a word into the next")

    def tokens_of(self, text: str, start: int = 0) -> Tokens | None:
        """The tokens of a part of a text that begins at byte `start`; None where their bytes are not the part's."""
        ids = self.encode(text) if text else []
        if b"".join(map(self.tokens.__getitem__, ids)) != text.encode():
            return None
        ids = np.array(ids, np.int64)
        return Tokens(ids, start + np.cumsum(self.sizes[ids]))

    def cut(self, text: str, near: int) -> int:
        """First place from `near` on where the text can be cut without changing a token.

        No token holds the two bytes beside it. An apostrophe there could start a
        contraction, and white space is split by what follows it. Texts without such
        a place stay whole.
        """
        while 0 < near < len(text) and (text[near] == "'" or text[near - 1].isspace() or self.joined[text[near - 1].encode()[-1], text[near].encode()[0]]):
            near += 1
        return min(near, len(text))


class ByteTokenizer(Vocabulary):
    """A byte-level BPE vocabulary file; special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            entries = json.load(file)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t["id"] for t in entries["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in entries["model"]["vocab"].items() if i not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class PieceTokenizer(Vocabulary):
    """A sentencepiece model with byte fallback."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = ((self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size()))
        super().__init__([bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces])

    def encode(self, text: str) -> list[int]:
        # The model puts a space before its text, and a line break joins with nothing, so what follows is encoded as within a text.
        return self.model.encode("\n" + text)[2:]


@dataclass
class Groups:
    """Closed groups: their ids as text, how many groups and tokens there are, and how often each id pair meets in them."""

    text: bytes = b""
    n: int = 0
    n_a: int = 0
    n_b: int = 0
    pairs: np.ndarray = field(default_factory=lambda: EMPTY)
    times: np.ndarray = field(default_factory=lambda: EMPTY)

    def __add__(self, other: Groups) -> Groups:
        if not self.n or not other.n:
            return self if self.n else other
        pairs, where = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.bincount(where, np.concatenate([self.times, other.times])).astype(np.int64)
        return Groups(self.text + b";" + other.text, self.n + other.n, self.n_a + other.n_a, self.n_b + other.n_b, pairs, times)


@lru_cache(maxsize=None)
def written(bits: int) -> list[bytes]:
    """Decimal numbers of up to so many bits, each followed by a comma, a bar and a semicolon."""
    return [str(i).encode() + mark for i in range(1 << bits) for mark in (b",", b"|", b";")]


@dataclass
class Linked:
    """Groups in detail: where each ends, its tokens on both sides, every id with the mark after it, and all id pairs."""

    cuts: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    ids: list[bytes]
    pairs: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Linked:
        """Groups of tokens that begin and end at shared cuts."""
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        in_a, in_b = np.searchsorted(cuts, a.ends), np.searchsorted(cuts, b.ends)
        n_a, n_b = np.bincount(in_a), np.bincount(in_b)
        until_a, until_b = np.cumsum(n_a), np.cumsum(n_b)

        line = np.empty(len(a.ids) + len(b.ids), np.int64)
        line[np.arange(len(a.ids)) + (until_b - n_b)[in_a]] = a.ids * 3
        line[np.arange(len(b.ids)) + until_a[in_b]] = b.ids * 3
        line[until_a + until_b - n_b - 1] += 1
        line[until_a + until_b - 1] += 2
        ids = list(map(written((int(line.max()) // 3).bit_length()).__getitem__, line.tolist()))

        repeats = n_b[in_a]
        first = np.cumsum(repeats) - repeats
        partner = np.arange(repeats.sum()) - np.repeat(first - (until_b - n_b)[in_a], repeats)
        return cls(cuts, n_a, n_b, ids, np.repeat(a.ids, repeats) << 32 | b.ids[partner])


def close(a: Tokens, b: Tokens) -> Groups:
    """Sum up the groups of tokens that begin and end at shared cuts."""
    if not len(a.ids):
        return Groups()
    linked = Linked.of(a, b)
    return Groups(b"".join(linked.ids)[:-1], len(linked.cuts), len(a.ids), len(b.ids), *np.unique(linked.pairs, return_counts=True))


@dataclass
class Fragment:
    """What a range of a text knows. Without a shared cut all its tokens are in `before`."""

    before: tuple[Tokens, Tokens]
    groups: Groups | None
    after: tuple[Tokens, Tokens]

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Fragment:
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        if not len(cuts):
            return cls((a, b), None, (NO_TOKENS, NO_TOKENS))
        (a1, a2), (b1, b2) = (np.searchsorted(t.ends, cuts[[0, -1]], side="right") for t in (a, b))
        return cls((a[:a1], b[:b1]), close(a[a1:a2], b[b1:b2]), (a[a2:], b[b2:]))

    def __add__(self, other: Fragment) -> Fragment:
        open_ = self.before if self.groups is None else self.after
        middle = Fragment.of(open_[0] + other.before[0], open_[1] + other.before[1])
        if self.groups is None:
            if other.groups is None:
                return middle
            # Where `other` has closed groups, its first cut is one of the middle's too.
            return Fragment(middle.before, middle.groups + other.groups, other.after)
        if middle.groups is None:
            return Fragment(self.before, self.groups, middle.before)
        return Fragment(self.before, self.groups + close(*middle.before) + middle.groups + (other.groups or Groups()), other.after if other.groups is not None else middle.after)

    def whole(self) -> Groups:
        """All groups of a text that this fragment covers from its first to its last byte."""
        return close(*self.before) + (self.groups or Groups())


class Aligner:
    """Aligns whole texts word by word, and ranges of long ones as fragments."""

    def __init__(self, bytes_path: str, pieces_path: str) -> None:
        self.a, self.b = ByteTokenizer(bytes_path), PieceTokenizer(pieces_path)
        #: Groups, id pairs and numbers of tokens (of A above 32 bits) by word; None if a tokenizer changes its bytes.
        self.words: dict[str, tuple[bytes, bytes, int] | None] = {}

    def learn(self, words: list[str]) -> None:
        """Align words, given without their leading space, as one text; only the last may be empty or end with white space."""
        text = " " + " ".join(words)
        a, b = self.a.tokens_of(text), self.b.tokens_of(text)
        if a is None or b is None:
            if len(words) == 1:
                self.words[words[0]] = None
            else:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            return
        linked = Linked.of(a, b)
        last = np.searchsorted(linked.cuts, np.cumsum([len(w.encode()) + 1 for w in words]))
        until = lambda counts: np.cumsum(counts)[last].tolist()
        pairs, sizes = linked.pairs.tobytes(), np.diff(np.cumsum(linked.n_a << 32 | linked.n_b)[last], prepend=0).tolist()
        start = pair = 0
        for word, stop, pair_stop, size in zip(words, until(linked.n_a + linked.n_b), until(linked.n_a * linked.n_b), sizes):
            self.words[word] = b"".join(linked.ids[start:stop])[:-1], pairs[8 * pair : 8 * pair_stop], size
            start, pair = stop, pair_stop

    def align(self, texts: list[str | None]) -> Iterator[Groups]:
        """All groups of each text with a space before it."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        simple = lambda text: text[0] != " " and not WHITE_BEFORE_SPACE.search(text)
        split = [(text.split(" ") if simple(text) else WORD_START.split(text)) if text else [] for text in texts]
        new = {word for words in split for word in words}.difference(self.words)
        alone = [word for word in new if not word or word[-1].isspace()]
        if together := list(new.difference(alone)):
            self.learn(together)
        for word in alone:
            self.learn([word])
        for words in split:
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                yield Groups()
                continue
            groups, pairs, sizes = zip(*found)
            text, size = b";".join(groups), sum(sizes)
            yield Groups(text, text.count(b";") + 1, size >> 32, size & 0xFFFFFFFF, *np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True))

    def ranges(self, text: str) -> Iterator[tuple[str, int, str, int]]:
        """Ranges of a text: for each tokenizer its part, and the byte where that starts."""
        cuts = [[0, *(v.cut(text, near) for near in range(RANGE, len(text), RANGE)), len(text)] for v in (self.a, self.b)]
        parts = [[text[i:j] for i, j in zip(c, c[1:])] for c in cuts]
        starts = [np.cumsum([0, *(len(p.encode()) for p in of)]).tolist() for of in parts]
        return zip(parts[0], starts[0], parts[1], starts[1])

    def fragment(self, text_a: str, start_a: int, text_b: str, start_b: int) -> Fragment | None:
        """A range's fragment; None where a tokenizer changes the bytes."""
        a, b = self.a.tokens_of(text_a, start_a), self.b.tokens_of(text_b, start_b)
        return None if a is None or b is None else Fragment.of(a, b)


@lru_cache(maxsize=1)
def load(bytes_path: str, pieces_path: str) -> Aligner:
    return Aligner(bytes_path, pieces_path)


LINKS = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: int>>"


def to_rows(keys: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    """Each text's groups beside its doc_id."""
    pairs, times = (np.concatenate([getattr(g, name) for g in found] or [EMPTY]) for name in ("pairs", "times"))
    offsets = np.cumsum([0, *(len(g.pairs) for g in found)])
    parts = {"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "times": times}
    links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(v, pa.int32()) for v in parts.values()], list(parts)))
    columns = {
        "doc_id": keys,
        "n_a": pa.array([g.n_a for g in found], pa.int64()),
        "n_b": pa.array([g.n_b for g in found], pa.int64()),
        "n_groups": pa.array([g.n for g in found], pa.int64()),
        "n_links": pa.array([int(g.times.sum()) for g in found], pa.int64()),
        "groups": pa.array([g.text.decode() for g in found], pa.string()),
        "links": links,
    }
    return pa.record_batch(list(columns.values()), list(columns))


def join_fragments(rows: DataFrame) -> DataFrame:
    """Join the fragments of each text (columns row, place and fragment), neighbours first, until one is left."""

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(f) for f in frame.sort_values("place")["fragment"]]
        whole = None if any(p is None for p in parts) else reduce(Fragment.__add__, parts)
        return frame.iloc[:1].assign(place=frame["place"].min() // FAN_IN, fragment=[pickle.dumps(whole)])

    last = rows.agg(F.max("place")).first()[0] or 0
    while last:
        rows = save(rows.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInPandas(join, rows.schema), "fragments")
        last //= FAN_IN
    return rows


def align(documents: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align both tokenizers' tokens over each text with a space before it.

    `documents` has doc_id and text; other columns are left out. Returns doc_id, the
    numbers of tokens (n_a, n_b), groups and linked tokens (n_links), the groups as
    text (`a1,a2|b1;a3|b2,b3`) and links: how often each id pair meets within a group.
    A null or empty text has no tokens, nor has one whose bytes a tokenizer changes.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    long = F.coalesce(F.length("text") >= RANGE, F.lit(False))

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(bytes_path, pieces_path)
        for batch in batches:
            for k in range(0, len(batch), BATCH // RANGE):
                part = batch.slice(k, BATCH // RANGE)
                yield to_rows(part["doc_id"], list(aligner.align(part["text"].to_pylist())))
        aligner.words.clear()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(bytes_path, pieces_path)
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                ranges = [(row, k, *found) for k, found in enumerate(aligner.ranges(" " + text))]
                yield pa.record_batch([pa.array(c) for c in zip(*ranges)], ["row", "place", "a", "start_a", "b", "start_b"])

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(bytes_path, pieces_path)
        for batch in batches:
            for k, found in enumerate(zip(*(batch[c].to_pylist() for c in ("a", "start_a", "b", "start_b")))):
                yield pa.record_batch([*batch.select(["row", "place"]).slice(k, 1).columns, pa.array([pickle.dumps(aligner.fragment(*found))])], ["row", "place", "fragment"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch["fragment"].to_pylist()):
                whole = pickle.loads(data)
                yield to_rows(batch["doc_id"].slice(k, 1), [whole.whole() if whole else Groups()])

    short = documents.where(~long).select("doc_id", "text").mapInArrow(align_short, f"doc_id {kind}, {LINKS}")
    texts = save(documents.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    ranges = texts.select("row", "text").mapInArrow(cut, "row long, place long, a string, start_a long, b string, start_b long")
    # Dealt anew, the ranges of one text are aligned by many tasks.
    fragments = save(ranges.repartition("row", "place").mapInArrow(align_ranges, "row long, place long, fragment binary"), "fragments")
    joined = join_fragments(fragments).join(texts.select("row", "doc_id"), "row").select("doc_id", "fragment")
    return short.union(joined.mapInArrow(finish, f"doc_id {kind}, {LINKS}"))


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked (n), and the highest such count of its first id (best)."""
    pairs = save(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("n")), "linked-pairs")
    return save(pairs.join(pairs.groupBy("a").agg(F.max("n").alias("best")), "a"), "link-counts")


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each row its links whose pair is the commonest of its first id (n_best), and the sum of its links' counts (count_sum).

    `aligned` has a column row that tells its rows apart.
    """
    if counts.count() <= MOST_SHARED:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline("links")).join(counts, ["a", "b"])
    best = F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0))
    rated = links.groupBy("row").agg(best.cast("long").alias("n_best"), F.sum(F.col("times") * F.col("n")).cast("long").alias("count_sum"))
    return aligned.join(rated, "row", "left").na.fill(0, ["n_best", "count_sum"])


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two public tokenizers over all documents and rate each document's links by how common they are."""
    documents, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"]
    aligned = align(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise("").alias("groups_sha256")
    aligned = save(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "alignments")
    return rate_links(aligned, count_links(aligned)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
