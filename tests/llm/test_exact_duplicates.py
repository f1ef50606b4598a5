"""Exact duplicates against a plain grouping; the texts are made up for the tests."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from wardlink.llm import exact_duplicates as D


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_filter_finds_its_keys_and_few_others(size):
    keys = np.random.default_rng(size).integers(0, 2**63, size + 50_000, dtype=np.uint64)
    stored = D.FuseFilter.build(np.append(keys[:size], keys[:size]))
    assert stored.contains(keys[:size]).all()
    assert stored.contains(keys[size:]).mean() < 0.006
    assert size < 1000 or len(stored.slots) < 1.5 * size + 500


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, i in g}


def test_equals_plain_grouping(spark):
    texts = ["a b", "ab", "a\tb ", " ab", None, "", " \n", "long " * 9000, "long" * 9000, "é", "é", "new", "n e w", "once"]
    rows = list(enumerate(texts * 2 + ["ab"] * 200 + ["a b  "]))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, size int")
    for snapshot in ("doc_id % 2 = 0", "doc_id < 14", "false", "true"):
        found = D.find_duplicates(table.where(snapshot), table.where(f"not ({snapshot})"))
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_bytes_decide_where_digests_agree(spark, monkeypatch):
    weak = lambda rows: rows.select("doc_id", D.F.length("text").cast("long").alias("chars"), D.F.unhex(D.F.sha2(D.F.substring("text", 1, 1), 256)).alias("digest"))
    monkeypatch.setattr(D, "digests", weak)
    table = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "ac"), (4, "b")], "doc_id long, text string")
    found = D.find_duplicates(table.where("doc_id = 1"), table.where("doc_id > 1"))
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert D.find_duplicates(nothing, nothing).isEmpty()
