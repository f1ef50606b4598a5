"""Find exact duplicates between a stored snapshot of documents and a new batch.

Texts are equal if they differ in white space only. A snapshot never changes, so
its digests are put into static binary fuse filters, one for each bucket of
digests; these take about nine bits a text. The filters screen the batch's
digests: most new texts are told apart there and never meet the snapshot. The
others are looked up in their exact bucket and compared byte by byte. Documents of
the batch that the snapshot lacks are grouped among themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.near_duplicates import likely_among, save
from wardlink.llm.shingles import mix

#: Digests in one filter, on average.
BUCKET = 500_000


@dataclass
class FuseFilter:
    """A set of 64-bit keys in about nine bits each; it finds all of its keys and one in 256 others."""

    seed: int
    segment: int
    slots: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots of each key, in neighbouring segments, and its fingerprint."""
        hashes = mix(keys ^ mix(np.array([seed], np.uint64)))
        first = ((hashes >> np.uint64(32)) * np.uint64(size - 2 * segment)) >> np.uint64(32)
        within, more = np.uint64(segment - 1), mix(hashes)
        second = (first + np.uint64(segment)) ^ (more & within)
        third = (first + np.uint64(2 * segment)) ^ ((more >> np.uint64(24)) & within)
        return np.stack([first, second, third]).astype(np.int64), (more >> np.uint64(56)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys, seed = np.unique(keys), 0
        n = max(2, len(keys))
        segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
        wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(wanted / segment) - 2) + 2) * segment
        while True:
            places, marks = cls.places(keys, seed, segment, size)
            order = cls.peel(places, size)
            if order is not None:
                break
            seed += 1
        slots = np.zeros(size, np.uint8)
        for found, own in reversed(order):
            # A key's own slot is still zero, so all three may be combined.
            slots[own] = marks[found] ^ np.bitwise_xor.reduce(slots[places[:, found]], axis=0)
        return cls(seed, segment, slots)

    @staticmethod
    def peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of keys that have a slot of their own once later rounds are placed, with these slots; None if some have none."""
        counts = np.bincount(places.ravel(), minlength=size)
        sums = np.bincount(places.ravel(), np.tile(np.arange(places.shape[1]), 3), minlength=size).astype(np.int64)
        order, left, touched = [], places.shape[1], np.arange(size)
        while left:
            own = touched[counts[touched] == 1]
            if not len(own):
                return None
            found, place = np.unique(sums[own], return_index=True)
            order.append((found, own[place]))
            touched = places[:, found].ravel()
            np.subtract.at(counts, touched, 1)
            np.subtract.at(sums, touched, np.tile(found, 3))
            left, touched = left - len(found), np.unique(touched)
        return order

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, marks = self.places(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=0) == marks


def bare(text: Column) -> Column:
    """The text without white space; a null one is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digests(documents: DataFrame) -> DataFrame:
    """Id, length and SHA-256 of each document's bare text."""
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", length.alias("chars"), F.unhex(F.sha2(F.encode(bare(F.col("text")), "UTF-8"), 256)).alias("digest"))


def group(rows: DataFrame, *keys: str) -> DataFrame:
    """Each text's longest document, the smallest id among equals, and how many documents have it."""
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id")))
    return rows.groupBy(*keys).agg(best.alias("best"), F.count("*").alias("size"))


def bucket(count: int) -> Column:
    """One of `count` buckets, by the first bytes of the digest."""
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % count


def key(values: pd.Series) -> np.ndarray:
    """Bytes 8 to 15 of each digest as a number."""
    return np.frombuffer(b"".join(v[8:16] for v in values), np.uint64)


def build_filters(known: DataFrame, buckets: int) -> DataFrame:
    """A filter for each bucket of the snapshot's digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        built = FuseFilter.build(key(rows["digest"]))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "seed": built.seed, "segment": built.segment, "slots": [built.slots.tobytes()]})

    return known.select(bucket(buckets).alias("bucket"), "digest").groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, slots binary")


def screen(new: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The distinct digests of a batch that the snapshot may hold."""

    def check(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or rows.empty:
            return rows[["digest"]].iloc[:0]
        one = stored.iloc[0]
        return rows.loc[FuseFilter(one["seed"], one["segment"], np.frombuffer(one["slots"], np.uint8)).contains(key(rows["digest"])), ["digest"]]

    rows = new.select(bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
    return filters.groupBy("bucket").cogroup(rows).applyInPandas(check, "digest binary")


def differing(snapshot: DataFrame, batch: DataFrame, hits: DataFrame) -> DataFrame:
    """Ids of the batch's documents whose text is not that of the snapshot's document with the same digest.

    `hits` has doc_id, digest and known, the snapshot's document.
    """
    text = lambda rows, ids, name: likely_among(rows.select(F.col("doc_id").alias(name), bare(F.col("text")).alias(f"{name}_text")), ids, name)
    known = hits.groupBy("digest", "known").count().drop("count")
    known = text(snapshot, known.select("known"), "known").join(known, "known").select("digest", "known_text")
    found = text(batch, hits.select("doc_id"), "doc_id").join(hits.select("doc_id", "digest"), "doc_id")
    return found.join(known, "digest").where("doc_id_text <> known_text").select("doc_id").distinct()


def find_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Which document stays for each document of the snapshot and the batch.

    Both have doc_id (unique and not null) and text; other columns are left out. Of
    documents that differ in white space only, the longest stays, the smallest id
    among equals; null and empty texts are equal. Returns doc_id, keep_id,
    group_size, kept and text_sha256, that of the text without white space.
    """
    old, new = save(digests(snapshot), "snapshot-digests"), save(digests(batch), "batch-digests")
    known, fresh = save(group(old, "digest"), "snapshot-texts"), save(group(new, "digest"), "batch-texts")
    buckets = 1 + max(known.count(), fresh.count()) // BUCKET
    maybe = screen(fresh, save(build_filters(known, buckets), "filters"), buckets)
    same = save(known.join(maybe, "digest").select("digest", F.col("best.doc_id").alias("known")), "shared-texts")
    clashes = save(differing(snapshot, batch, save(new.join(same, "digest").select("doc_id", "digest", "known"), "shared-documents")), "clashing-documents")

    # A document whose bytes differ in spite of its digest belongs to a group of the batch alone.
    new = new.join(clashes.withColumn("apart", F.lit(True)), "doc_id", "left")
    rows = old.withColumn("apart", F.lit(False)).unionByName(new.withColumn("apart", F.coalesce("apart", F.lit(False))))
    groups = save(group(rows, "digest", "apart"), "equal-texts")
    keep = F.col("best.doc_id")
    return rows.join(groups, ["digest", "apart"]).select("doc_id", keep.alias("keep_id"), F.col("size").alias("group_size"), (F.col("doc_id") == keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the equal texts of all documents, half of which count as a stored snapshot and half as a new batch."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stored = F.xxhash64("doc_id") >= 0
    return find_duplicates(documents.where(stored), documents.where(~stored))
