"""Remove passages that other documents hold already, by hashing lines and their sentences.

A unit is a sentence of a line, or the whole line. Units are normalised to their
lower-case words and grouped by digest over all documents. The earliest
occurrence stays and the others go, where they make up a passage long enough.
Short sentences recur by chance, so that takes more words than a whole line does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.llm.near_duplicates import save
from wardlink.llm.shingles import ODD, find_words, mix

#: The blank or line break that ends a unit.
UNIT_END = re.compile(r"\n|(?<=[.!?])\s")


def find_sentences(text: str) -> tuple[np.ndarray, ...]:
    """Digest, first word's start, last word's end and number of words of each sentence that has a word."""
    hashes, starts, ends = find_words(text)
    breaks = np.array([m.start() for m in UNIT_END.finditer(text)], np.int64)
    unit = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])[: len(unit)])
    if not len(first):
        return first, first, first, first
    words = np.diff(np.append(first, len(unit)))
    place = np.arange(len(unit)) - np.repeat(first, words)
    digest = mix(np.add.reduceat(hashes * ODD[place % len(ODD)], first) + words.astype(np.uint64))
    return digest.view(np.int64), starts[first], ends[first + words - 1], words


def find_units(text: str, line_words: range) -> tuple[np.ndarray, ...]:
    """The sentences, then the lines whose number of words is in `line_words`.

    After what `find_sentences` gives come the number of the unit's first sentence and whether it is a line.
    """
    digest, start, end, words = find_sentences(text)
    count = len(digest)
    breaks = np.array([m.start() for m in re.finditer("\n", text)], np.int64)
    line = np.searchsorted(breaks, start)
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:count])
    sentences = np.diff(np.append(first, count))
    total = np.add.reduceat(words, first) if count else words
    chosen = (total >= line_words.start) & (total < line_words.stop)
    if not chosen.any():
        return digest, start, end, words, np.arange(count), np.zeros(count, bool)
    place = np.arange(count) - np.repeat(first, sentences)
    lines = mix(np.add.reduceat(digest.view(np.uint64) * ODD[place % len(ODD)], first)).view(np.int64)
    units = (digest, lines), (start, start[first]), (end, end[first + sentences - 1]), (words, total), (np.arange(count), first)
    return *(np.append(a, b[chosen]) for a, b in units), np.arange(count + chosen.sum()) >= count


def list_units(frames: Iterator[pd.DataFrame], line_words: range) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [find_units(text, line_words) for text in frame["text"]]
        rows = {c: np.repeat(frame[c].to_numpy(), [len(units[0]) for units in found]) for c in ("key", "text_hash")}
        yield pd.DataFrame(rows | {c: np.concatenate([units[k] for units in found] or [[]]) for k, c in enumerate(("digest", "start", "end", "words", "unit", "line"))})


def find_repeats(documents: DataFrame, key: str = "doc_id", least_words: int = 12, least_line: int = 5) -> DataFrame:
    """Passages of `documents` (columns `key`, text) whose every unit occurs earlier: one row per passage.

    Columns: the key, text_hash, start and end in code points of the original
    text, words, and kept_in, the key of the document that keeps the first unit.
    Occurrences rank by key, then by place; a null key ranks last. Of a passage of
    fewer than `least_words` words, each whole line that was a line before and has
    `least_line` words or more is a passage of its own; the rest stays where it is.
    Rows that repeat both key and text are one document. Null and empty texts have
    no units.
    """
    rows = documents.where("text is not null").select(F.col(key).alias("key"), F.xxhash64("text").alias("text_hash"), "text")
    kind = documents.schema[key].dataType.simpleString()
    units = save(rows.mapInPandas(lambda frames: list_units(frames, range(least_line, least_words)), f"key {kind}, text_hash long, digest long, start int, end int, words int, unit int, line boolean"), "units")
    place = F.struct(F.col("key").isNull().alias("last"), "key", "text_hash", "unit")
    earliest = units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("latest"), F.count("*").alias("n"))
    earliest = save(earliest.where("kept <> latest").drop("latest"), "repeated-units")
    # Under 1000 digests can each stand for over a thousandth of all units; these are not gathered by a shuffle.
    often = F.col("n") > units.count() / 1000
    common = F.broadcast(earliest.where(often))
    met = units.join(common, "digest").unionByName(units.join(common, "digest", "left_anti").join(earliest.where(~often), "digest"))
    later = met.drop("n").where(place != F.col("kept")).distinct()
    document = ["key", "text_hash"]
    # The sentences of a repeated line are repeated too, so the line lies in the run of its first one.
    sentences = F.count_if(~F.col("line")).over(Window.partitionBy(*document).orderBy("unit", "line").rowsBetween(Window.unboundedPreceding, 0))
    found = F.struct("start", "end", "words", F.col("kept.key").alias("kept_in"))
    whole = F.struct(F.min("start").alias("start"), F.max("end").alias("end"), F.sum(F.when(~F.col("line"), F.col("words"))).alias("words"), F.min_by("kept.key", F.struct("unit", "line")).alias("kept_in"))
    runs = later.withColumn("run", F.col("unit") - sentences).groupBy(*document, "run").agg(whole.alias("whole"), F.collect_list(F.when(F.col("line"), found)).alias("lines"))
    passages = runs.select(*document, F.explode(F.when(F.col("whole.words") >= least_words, F.array("whole")).otherwise(F.col("lines"))).alias("passage"))
    return passages.select(F.col("key").alias(key), "text_hash", "passage.*")


def cut_repeats(documents: DataFrame, key: str = "doc_id", least_words: int = 12, least_line: int = 5) -> DataFrame:
    """`documents` with their repeated passages cut from the text; `removed` lists the passages' original places."""
    spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
    repeats = save(find_repeats(documents, key, least_words, least_line).groupBy(F.col(key).alias("of_key"), "text_hash").agg(spans), "passages")

    @F.pandas_udf("string")
    def without(texts: pd.Series, removed: pd.Series) -> pd.Series:
        def rest(text: str, spans: np.ndarray) -> str:
            edges = [0, *(edge for span in spans for edge in (span["start"], span["end"])), len(text)]
            return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return pd.Series([text if spans is None or text is None else rest(text, spans) for text, spans in zip(texts, removed)])

    rows = documents.drop("removed").select(F.struct("*").alias("row"), F.col(key).alias("own_key"), F.xxhash64("text").alias("own_hash"))
    joined = rows.join(repeats, F.col("own_key").eqNullSafe(F.col("of_key")) & (F.col("own_hash") == F.col("text_hash")), "left")
    return joined.select("row.*", "removed").withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(without("text", "removed")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that repeats earlier ones, with its place and the document that keeps it."""
    return find_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that earlier ones hold; `removed` tells where these stood in the original text."""
    return cut_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
