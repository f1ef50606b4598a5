"""Alignment against whole-text tokenizers and a byte-by-byte walk; the texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardlink.llm import token_alignment as A

TEXTS = [
    None, "", " ", "  two  spaces ", "It's a test, isn't it?", "line\nbreak\n\n  and tab\t.", "Ünïcödé ßtraße 東京都です。", "▁ is no space",
    "<s> and <|endoftext|> and <0x41>", "a\x00b", "😀😀 é ñ", "x" * 3000, "=" * 500 + " --- ", "word " * 300, "the the the", " \n   x",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(paths):
    """Groups of a text as lists of ids, by the tokenizers' own libraries."""
    tokenizer, model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    sizes = [A.load(*paths).a, A.load(*paths).b]

    def groups(text):
        if not text or "▁" in text:
            return []
        sides = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        ends = []
        for ids, vocabulary in zip(sides, sizes):
            end, found = 0, {}
            for i in ids:
                end += len(vocabulary.tokens[i])
                found[end] = i
            ends.append(found)
        result, group = [], ([], [])
        for place in sorted({*ends[0], *ends[1]}):
            for side, found in zip(group, ends):
                side += [found[place]] if place in found else []
            if place in ends[0] and place in ends[1]:
                result, group = [*result, group], ([], [])
        assert group == ([], [])
        return result

    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.mark.parametrize("size", [1, 7, 40])
def test_fragments_join_in_any_order(paths, plain, monkeypatch, size):
    monkeypatch.setattr(A, "RANGE", size)
    aligner = A.load(*paths)
    for text in filter(None, TEXTS):
        parts = [aligner.fragment(*found) for found in aligner.ranges(" " + text)]
        assert (None in parts) == ("▁" in text)
        if None not in parts:
            for order in (lambda n: 0, lambda n: n - 2, lambda n: random.Random(n).randrange(n - 1)):
                left = list(parts)
                while len(left) > 1:
                    k = order(len(left))
                    left[k : k + 2] = [left[k] + left[k + 1]]
                assert left[0].whole().text.decode() == written(plain(text))


def test_align_equals_a_walk_over_the_bytes(spark, paths, plain):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, links string")
    found = A.align(table, *paths).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(TEXTS) * 2))
    for r in found:
        groups = plain(TEXTS[r["doc_id"] % len(TEXTS)])
        pairs = Counter((a, b) for left, right in groups for a in left for b in right)
        assert r["groups"] == written(groups) and r["n_groups"] == len(groups)
        assert (r["n_a"], r["n_b"], r["n_links"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), sum(pairs.values()))
        assert {(x["a"], x["b"]): x["times"] for x in r["links"]} == pairs


def test_long_texts_pass_through_many_tasks(spark, paths, plain):
    words = [t for t in TEXTS if t and "▁" not in t]
    long = [" ".join(random.Random(k).choices(words, k=700)) for k in range(2)] + ["▁" + "word " * 30_000]
    table = spark.createDataFrame([(i % 3, t) for i, t in enumerate(long * 2)], "doc_id long, text string")
    found = [(r["doc_id"], r["groups"]) for r in A.align(table, *paths).collect()]
    assert sorted(found) == sorted((i % 3, written(plain(t))) for i, t in enumerate(long * 2))


def test_counts_and_rates(spark, paths, plain, monkeypatch):
    texts = ["the cat", "the cat the cat", "isn't", None, "the hat"]
    table = A.align(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *paths).withColumn("row", A.F.col("doc_id"))
    links = [Counter((a, b) for left, right in plain(t) for a in left for b in right) for t in texts]
    counts = Counter(pair for found in links for pair in found)
    best = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    for most in (0, 1000):
        monkeypatch.setattr(A, "MOST_SHARED", most)
        for r in A.rate_links(table, A.count_links(table)).collect():
            own = links[r["doc_id"]]
            assert r["count_sum"] == sum(times * counts[pair] for pair, times in own.items())
            assert r["n_best"] == sum(times for pair, times in own.items() if counts[pair] == best[pair[0]])


def test_empty_table(spark, paths):
    assert A.align(spark.createDataFrame([], "doc_id long, text string"), *paths).isEmpty()
