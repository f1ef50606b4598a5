"""WARC archives of pages: written as plain text files, read back by verified record chains.

An archive is a chain: each record's length says where the next one starts. A
payload may hold the very bytes that begin a record, so a reader that starts in
the middle of a file cannot trust them. Here tasks list every place where a
record might start together with the place its successor would have; following
these pointers from the start of the file keeps the true records only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.session import new_scratch_path

MAGIC = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, crawled: str = "1970-01-01T00:00:00Z", least: int = 100) -> None:
    """Write one record per row of `pages` (columns page_id, url, html) to WARC files in `path`.

    Of pages with equal payloads of at least `least` bytes, the one with the
    smallest id is stored as a response and the others as revisits that refer to
    it; repeated rows of that smallest id are responses all. A null payload is
    empty, a null id is written as an empty one and never referred to while
    another page has the payload.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id").alias("order"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": F.sha2(F.encode("html", "UTF-8"), 256), "size": F.octet_length("html")})
    shared = new_scratch_path(spark, "repeated-payloads")
    pages.where(F.col("size") >= least).groupBy("digest").agg(F.min("order").alias("response"), F.count("*").alias("copies")).where("copies > 1").select("digest", "response").write.parquet(shared)
    # Read from files, the repeated payloads have a known size: Spark broadcasts few of them and can split a frequent one otherwise.
    pages = pages.join(spark.read.parquet(shared), "digest", "left")
    revisit = F.col("response").isNotNull() & ~F.col("order").eqNullSafe(F.col("response"))

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(crawled)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response").cast("string"), F.lit(">"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    pages.select(record.alias("value")).write.option("lineSep", BLANK_LINE).text(path)


def header(text: Column, name: str) -> Column:
    """A header field's value within the first block of lines of `text`; null if it is absent."""
    return F.nullif(F.regexp_extract(F.substring_index(text, BLANK_LINE, 1), rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1), F.lit(""))


def scan_segments(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every place that looks like the start of a record, in their order."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), "value")


def find_inner_segments(segments: DataFrame) -> DataFrame:
    """Segments that belong to an earlier record, with the offset of that record.

    Columns: file, part, place, record. A record that owns such segments is
    listed too. Candidates whose successor is the next candidate form runs;
    pointers between runs are followed by doubling their reach each round, so a
    file without a misleading payload needs none. An archive file is of bounded
    size, and its rows here are a few numbers each.
    """
    spark, magic = segments.sparkSession, len(MAGIC)
    in_file = Window.partitionBy("file").orderBy("part", "place")
    # Only a length from 0 on leads forward, so pointers cannot run in circles.
    length = F.expr("try_cast(length_field as long)")
    content = F.when(length.between(0, 10**15), length)
    spots = segments.select("file", "part", "place", F.octet_length("value").alias("size"), header(F.col("value"), "Content-Length").alias("length_field"), F.octet_length(F.substring_index("value", BLANK_LINE, 1)).alias("head"))
    spots = spots.withColumn("start", F.sum(F.col("size") + magic).over(in_file) - F.col("size") - 2 * magic)
    spots = spots.withColumn("next", F.when(F.col("start") >= 0, F.col("start") + magic + F.col("head") + len(BLANK_LINE) + content + len(BLANK_LINE)))
    follows = F.lag("next").over(in_file).eqNullSafe(F.col("start"))
    spots = spots.withColumn("breaks", (~follows).cast("int")).withColumn("run", F.sum("breaks").over(in_file))
    stored = new_scratch_path(spark, "record-starts")
    spots.select("file", "part", "place", "start", "next", "run").write.parquet(stored)
    spots = spark.read.parquet(stored)

    last = spots.groupBy("file", "run").agg(F.max_by("next", "start").alias("next"))
    entries = spots.select("file", F.col("start").alias("next"), F.col("run").alias("to_run"), F.col("start").alias("to_start"))
    jumps = last.join(entries, ["file", "next"]).select("file", "run", "to_run", "to_start")
    reached = spots.where("start = 0").select("file", "run", F.col("start").alias("entry"))
    while not jumps.isEmpty():
        reached = reached.union(reached.join(jumps, ["file", "run"]).select("file", F.col("to_run").alias("run"), F.col("to_start").alias("entry")))
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to_run").alias("far_run"), F.col("to_start").alias("far_start"))
        jumps = jumps.join(onward, ["file", "to_run"]).select("file", "run", F.col("far_run").alias("to_run"), F.col("far_start").alias("to_start"))
        reached, jumps = reached.checkpoint(), jumps.checkpoint()

    true_start = F.when(F.col("start") >= F.col("entry"), F.col("start"))
    owned = spots.where("start >= 0").join(reached, ["file", "run"], "left")
    owned = owned.withColumn("record", F.last(true_start, ignorenulls=True).over(in_file))
    segments_of = F.count("*").over(Window.partitionBy("file", "record"))
    return owned.withColumn("n", segments_of).where("n > 1").select("file", "part", "place", "record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in `path`.

    Columns: record_type, record_id, refers_to, target_uri, payload, and the full
    payload's payload_bytes and payload_digest (bare hex SHA-256). A revisit has
    no payload of its own; its size and digest are those its headers state.
    """
    segments = scan_segments(spark, path)
    stored = new_scratch_path(spark, "inner-segments")
    find_inner_segments(segments).write.parquet(stored)
    inner = spark.read.parquet(stored)
    whole = segments.where("value <> ''").join(inner, ["file", "part", "place"], "left_anti").select("value")
    if not inner.isEmpty():
        parts = segments.join(inner, ["file", "part", "place"]).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("part", "place", "value"))).alias("parts"))
        whole = whole.union(parts.select(F.array_join("parts.value", MAGIC)))

    record = F.col("value")
    block = F.expr("substring(value, instr(value, '\\r\\n\\r\\n') + 4)")
    records = whole.select(
        header(record, "WARC-Type").alias("record_type"),
        header(record, "WARC-Record-ID").alias("record_id"),
        header(record, "WARC-Refers-To").alias("refers_to"),
        header(record, "WARC-Target-URI").alias("target_uri"),
        header(record, "WARC-Payload-Digest").alias("stated_digest"),
        block.alias("block"),
    )
    payload = F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4, length(block) - instr(block, '\\r\\n\\r\\n') - 7)")
    records = records.withColumns({"stated_bytes": header(F.col("block"), "Content-Length").cast("long"), "payload": F.when(F.col("record_type") == "response", payload)})
    return records.select(
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "payload",
        F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(F.encode("payload", "UTF-8"), 256), F.regexp_replace("stated_digest", "^sha256:", "")).alias("payload_digest"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds."""
    path = new_scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(.*)>$', 1) as long)")
    return read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
