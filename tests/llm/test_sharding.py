import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlink.llm.sharding import jump_hash, shard_documents, write_shards


def test_appending_a_shard_moves_rows_only_into_it():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 2, 7, 24):
        before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        moved = before != after
        assert (after[moved] == shards).all()
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert np.bincount(before, minlength=shards).min() > 0.8 * len(keys) / shards


def test_shards_keep_every_row_and_number_it_without_gaps(spark, tmp_path):
    text = "x" * 50
    rows = [(i % 40 if i % 7 else None, None if i % 11 == 0 else text * (i % 3), i, "old") for i in range(500)]
    table = spark.createDataFrame(rows, "id long, text string, n long, slot string").repartition(5)
    stored = write_shards(table, "id", 6, str(tmp_path / "shards")).toPandas()
    assert sorted(stored["n"]) == list(range(500))
    assert stored.groupby("id", dropna=False)["shard"].nunique().max() == 1
    for _, shard in stored.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_empty_table(spark, tmp_path):
    assert write_shards(spark.createDataFrame([], "id long, text string"), "id", 4, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_sizes_and_checksums(spark, data_root, folder):
    documents = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    expected = sorted((str(r.doc_id), len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in documents.select("doc_id", "text").collect())
    placed = shard_documents(spark, f"{data_root}/{folder}")
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in placed.collect()) == expected
    assert placed.where((F.col("shard") != F.col("grown_shard")) & (F.col("grown_shard") != 24)).count() == 0
