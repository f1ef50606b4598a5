"""Find passages of benchmark items in documents, and drop the documents that hold them.

An index of the items' word shingles finds every window of a text that shares one
with an item. The shingles of both are then compared exactly, so no passage is
lost to a fingerprint. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.session import new_scratch_path

SHINGLE = 5


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: str) -> Column:
    """Hash of the five words from each word on; the last four are shorter and are left out."""
    every = F.transform(words, lambda word, k: F.xxhash64(word, *[F.get(words, k + i) for i in range(1, SHINGLE)]))
    return F.slice(every, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared part of two lists of shingles, each weighted by how often it occurs: sum of least over sum of most."""
    shared = f"aggregate(array_distinct({a}), 0, (n, s) -> n + least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def read_items(benchmark: DataFrame) -> DataFrame:
    """Items with their shingles, length and item_key, which items of the same words share; those of fewer than five words have no shingle and are left out."""
    items = benchmark.select(F.col("item_id"), words_of(F.col("text")).alias("item_words")).withColumn("length", F.size("item_words"))
    items = items.where(F.col("length") >= SHINGLE).withColumn("item_key", F.md5(F.encode(F.array_join("item_words", " "), "UTF-8")))
    return items.select("item_id", "item_key", "length", shingles_of("item_words").alias("item_shingles"))


def find_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of `texts` (columns text_key, text) with an item that they can resemble: columns text_key, start, length, item_key.

    Similar passages share a shingle, so a window is laid wherever a text and an
    item have one in common, such that both shingles coincide.
    """
    marks = items.select("item_key", "length", F.posexplode("item_shingles").alias("place", "shingle")).distinct()
    # The outer form keeps Spark from computing the shingles a second time as a filter.
    spots = texts.withColumn("words", words_of(F.col("text"))).select("text_key", F.size("words").alias("size"), shingles_of("words").alias("shingles"))
    spots = spots.select("text_key", "size", F.posexplode_outer("shingles").alias("at", "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("size") - F.col("length")))
    return spots.join(marks, "shingle").select("text_key", start.alias("start"), "length", "item_key").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in `documents` (column text): one row per text and item.

    Columns: text_key (the text's MD5, which copies share), item_id, start and
    length of the most similar window in words, and its similarity. `benchmark`
    has columns item_id and text. Case and marks between words do not count.
    Null and empty texts hold nothing; a text shorter than an item is compared as
    a whole; items of fewer than five words are never found.
    """
    spark = documents.sparkSession
    texts = documents.select(F.md5(F.encode("text", "UTF-8")).alias("text_key"), "text").where("text <> ''")
    stored_items, stored_windows = new_scratch_path(spark, "benchmark-items"), new_scratch_path(spark, "item-windows")
    items = read_items(benchmark)
    items.write.parquet(stored_items)
    items = spark.read.parquet(stored_items)
    find_windows(texts, items).write.parquet(stored_windows)

    windows = texts.join(spark.read.parquet(stored_windows), "text_key").withColumn("words", words_of(F.col("text")))
    windows = windows.select("text_key", "start", "length", "item_key", F.expr("slice(words, start + 1, length)").alias("words")).dropDuplicates(["text_key", "start", "item_key"])
    pairs = windows.withColumn("shingles", shingles_of("words")).join(items.drop("length"), "item_key")
    alike = pairs.withColumn("similarity", weighted_similarity("shingles", "item_shingles")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "length")).alias("best")
    return alike.groupBy("text_key", "item_id").agg(best).select("text_key", "item_id", (-F.col("best.before")).alias("start"), "best.length", "best.similarity")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of `documents` whose text holds no benchmark item; all their columns are kept."""
    spark = documents.sparkSession
    leaks = new_scratch_path(spark, "leaks")
    find_leaks(documents, benchmark, **options).select("text_key").distinct().write.parquet(leaks)
    rows = documents.select(F.struct("*").alias("row"), F.md5(F.encode("text", "UTF-8")).alias("text_key"))
    return rows.join(spark.read.parquet(leaks), "text_key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the place of the passage and its similarity."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    leaks = new_scratch_path(spark, "leaks")
    find_leaks(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).write.parquet(leaks)
    keys = documents.select("doc_id", F.md5(F.encode("text", "UTF-8")).alias("text_key"))
    return keys.join(spark.read.parquet(leaks), "text_key").select("doc_id", "item_id", "start", "length", "similarity")
