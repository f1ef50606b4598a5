"""Pack tokenised documents into fixed-length training sequences with a controlled mixture.

Each source is a queue of tokens. Windows of many sequences are filled by deficit
round-robin: in every round a queue may send its quantum, which is its share of a
window, and what it could not send as a whole token is carried to the next round.
Up to round w a queue has thus sent floor(w * quantum) tokens, so every task can
tell the place of any token from the queue's totals alone; deficits carry over
windows and partitions without a task that sees them all.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wardlink.session import new_scratch_path

END_OF_DOCUMENT = 1
#: A source with less than this part of all tokens shares one queue with others like it, unless it has a weight of its own.
SMALL = 1 / 1024
#: The shared queue is put in order in so many slices, each by a task of its own.
SLICES = 4096
ID_BYTES = 4
#: Texts encoded or cut at a time.
TEXTS = 256
PIECE = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")


#: A word of common Latin letters, and the marks after it; the tokenizer splits these two apart.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids by word, as little-endian 32-bit numbers, found when first asked for.

    For tokenizers that lower their text and whose pieces never reach over white
    space or from letters to marks. Words of common letters skip the steps that
    would not change them and go straight to the tokenizer's merge rules.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        #: Bytes that the words and their ids take, about.
        self.taken = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = "".join(c for c in map(chr, range(0x61, 0x100)) if PLAIN_WORD.fullmatch(c))
        self.spelled = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            if plain[2]:
                ids = self[plain[1]] + self[plain[2]]
            else:
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.spelled))]).tobytes()
        elif PLAIN_WORD.fullmatch(lower := word.lower()) and lower != word:
            ids = self[lower]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        self.taken += 200 + len(word) + len(ids)
        return ids

    def clear(self) -> None:
        super().clear()
        self.taken = 0


class WordTokenizer:
    """Encodes texts word by word and keeps the ids of known words, up to about `most_kept` bytes."""

    def __init__(self, path: str, most_kept: int = 80_000_000) -> None:
        self.ids, self.most_kept = WordIds(path), most_kept

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.ids.taken > self.most_kept:
            self.ids.clear()
        # Lowering ASCII is what the tokenizer does, unless the text names a special token.
        lower = (text.lower() if text.isascii() and "<|" not in text else text for text in texts)
        return [b"".join(map(self.ids.__getitem__, text.replace("\n", " ").split(" "))) for text in lower]


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordTokenizer(path)


def tokenize(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Add each document's ids and its place among this task's tokens of its source."""
    tokenizer, sent, end = load_tokenizer(path), {}, array("I", [END_OF_DOCUMENT]).tobytes()
    part = TaskContext.get().partitionId()
    for batch in batches:
        for k in range(0, len(batch), TEXTS):
            rows = batch.slice(k, TEXTS)
            ids = [found + end for found in tokenizer.encode(rows["text"].to_pylist())]
            tokens, starts = [len(found) // ID_BYTES for found in ids], []
            for source, n in zip(rows["source"].to_pylist(), tokens):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + n
            columns = [pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()), pa.array([part] * len(ids), pa.int64()), pa.array(starts, pa.int64())]
            yield pa.record_batch([rows["key"], rows["source"], *columns], ["key", "source", "ids", "tokens", "part", "start"])
    # The worker outlives its task; the words must not.
    tokenizer.ids.clear()


@dataclass
class Mixture:
    """Where each queue's tokens go, given all queues' token totals and their quanta."""

    totals: np.ndarray
    quanta: np.ndarray
    length: int
    stride: int

    def sent(self, window: int) -> np.ndarray:
        """Tokens that each queue has sent before a window."""
        return np.minimum(self.totals, np.floor(window * self.quanta).astype(np.int64))

    @cached_property
    def bases(self) -> dict[int, np.ndarray]:
        return {}

    def base(self, window: int, queue: int) -> int:
        """Place in its window of the first token that a queue sends there."""
        if window not in self.bases:
            if len(self.bases) > 4096:
                self.bases.clear()
            sizes = self.sent(window + 1) - self.sent(window)
            self.bases[window] = np.cumsum(sizes) - sizes
        return int(self.bases[window][queue])

    def pieces(self, queue: int, start: int, tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """Cuts of a document that begins at token `start` of its queue: first token, length, sequence, offset."""
        quantum, done = float(self.quanta[queue]), 0
        window = int(start / quantum)
        while done < tokens:
            while np.floor((window + 1) * quantum) <= start + done:
                window += 1
            while np.floor(window * quantum) > start + done:
                window -= 1
            first = int(np.floor(window * quantum))
            until = min(tokens, int(np.floor((window + 1) * quantum)) - start)
            while done < until:
                sequence, offset = divmod(self.base(window, queue) + start + done - first, self.length)
                size = min(until - done, self.length - offset)
                yield done, size, window * self.stride + sequence, offset
                done += size


def cut(batches: Iterator[pa.RecordBatch], mixture: Mixture) -> Iterator[pa.RecordBatch]:
    """Cut documents into pieces, each with its ids and its place in a sequence."""
    for batch in batches:
        for k in range(0, len(batch), TEXTS):
            rows, found, cuts = batch.slice(k, TEXTS), [], []
            for row, (queue, start, ids) in enumerate(zip(*(rows[c].to_pylist() for c in ("queue", "start", "ids")))):
                tokens = len(ids) // ID_BYTES
                for first, size, sequence, offset in mixture.pieces(queue, start, tokens):
                    found.append(row)
                    cuts.append((first, size, ids[first * ID_BYTES : (first + size) * ID_BYTES], tokens, sequence, offset))
            columns = [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(PIECE, zip(*cuts))]
            yield pa.record_batch([rows["key"].take(pa.array(found)), *columns], ["key", *PIECE])


def interleave(rows: DataFrame) -> DataFrame:
    """Put the documents of many sources into one queue, each source spread evenly over it.

    `rows` has start (a document's place in its source), tokens, source and total,
    the source's tokens; start becomes the place in the queue. Documents are
    ordered by how far their source has come.
    """
    # Each source counts from another point of its documents; else all sources of a single document would meet at one place.
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("progress", (F.col("start") + point * F.col("tokens")) / F.col("total")).withColumn("slice", F.floor(F.col("progress") * SLICES))
    ahead = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most SLICES + 1 rows.
    slices = rows.groupBy("slice").agg(F.sum("tokens").alias("tokens")).select("slice", ahead(Window.orderBy("slice")).alias("sliced"))
    ordered = rows.withColumn("ahead", ahead(Window.partitionBy("slice").orderBy("progress", "source", "start")))
    return ordered.join(F.broadcast(slices), "slice").withColumn("start", F.col("sliced") + F.col("ahead"))


def pack(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", length: int = 2048, sequences: int = 256, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack every document (columns `key`, text, source) into sequences of at most `length` tokens.

    Returns one row per piece of a document: the key, start (its document's
    tokens before it), length, ids (little-endian 32-bit), doc_tokens,
    sequence_id and offset (its place in the sequence). A document is its token
    ids and an end mark; a null text is empty and a null source is a source of
    its own. Each token lies in exactly one piece, and a sequence has no gaps.

    A window is `sequences` sequences and holds every source in proportion to
    its tokens, or to `weights` where given; only the last sequence of a window
    is short. When a source runs dry, later windows go on without it. Small sources
    without a weight share a part of the window, in which they alternate.
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType
    rows = documents.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"))
    schema = T.StructType([T.StructField("key", kind), T.StructField("source", T.StringType()), T.StructField("ids", T.BinaryType()), T.StructField("tokens", T.LongType()), T.StructField("part", T.LongType()), T.StructField("start", T.LongType())])
    stored = new_scratch_path(spark, "tokens")
    rows.mapInArrow(lambda batches: tokenize(batches, tokenizer_path), schema).write.parquet(stored)
    tokens = spark.read.parquet(stored)

    parts = tokens.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    totals = parts.groupBy("source").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("n")).first()[0] or 0
    weighted = {f"={source}": weight for source, weight in (weights or {}).items()}
    # At most 1 / SMALL rows and those that have a weight.
    large = {r["source"]: r["n"] for r in totals.where((F.col("n") >= max(1, everything * SMALL)) | F.col("source").isin(list(weighted))).orderBy("source").collect()}
    names = [*large, None]
    sizes = np.array([*large.values(), everything - sum(large.values())], np.int64)
    shares = np.array([weighted.get(name, n / max(1, everything)) for name, n in zip(names, sizes)])
    # Rounding moves a queue's tokens by less than one a window; room for these keeps a window within its sequences.
    quanta = np.maximum(1.0, (length * sequences - len(names)) * shares / max(shares.sum(), 1e-300))
    mixture = Mixture(sizes, quanta, length, sequences + len(names) // length + 2)

    number = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for k, name in enumerate(large) for x in (name, k)]), F.col("source")) if large else F.lit(None), F.lit(len(large)))
    own = Window.partitionBy("source")
    before = F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = new_scratch_path(spark, "queue-starts")
    parts.select("source", "part", number.cast("int").alias("queue"), before.alias("before"), F.sum("n").over(own).alias("total")).write.parquet(starts)
    placed = tokens.join(spark.read.parquet(starts), ["source", "part"]).withColumn("start", F.col("start") + F.col("before"))
    columns = ["key", "queue", "start", "ids"]
    if sizes[-1]:
        shared = F.col("queue") == len(large)
        placed = placed.where(~shared).select(columns).union(interleave(placed.where(shared)).select(columns))
    placed = placed.select(columns)
    schema = T.StructType([T.StructField("key", kind), *(T.StructField(c, T.BinaryType() if c == "ids" else T.LongType()) for c in PIECE)])
    return placed.mapInArrow(lambda batches: cut(batches, mixture), schema).withColumnRenamed("key", key)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the pieces with their ids' checksums."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
