"""Join texts of similar word shingles by chosen paths.

Every run splits the texts by a token sampled from each one's set, the least
under the run's own order, so that two texts meet with the probability of their
similarity. A bucket that stays large is split again by a further token, and
what remains is compared pair by pair. Runs repeat until a pair at the threshold
is missed no more often than the target recall allows.

Equal texts are one text here and stand for all their copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.shingles import mix, shingle_hashes
from wardlink.session import new_scratch_path

#: Sampled tokens of each text. The first half choose buckets, the second half split large ones, and all estimate similarity.
TOKENS = 32
_ORDERS = np.random.default_rng(7).integers(0, 2**63, TOKENS, dtype=np.uint64)
#: Texts and shingles in a part of a bucket; larger buckets are compared part by part.
MOST_TEXTS, MOST_SHINGLES = 1500, 4_000_000


def save(rows: DataFrame, name: str) -> DataFrame:
    """Cut the lineage by a table in the shared folder, which also tells Spark the table's size."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sampled_tokens(shingles: np.ndarray) -> np.ndarray:
    """The least shingle hash under each of the orders."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1 << 16):
        part = shingles[k : k + (1 << 16)]
        for i, order in enumerate(_ORDERS):
            keyed = (part ^ order) * np.uint64(0x9E3779B97F4A7C15)
            least[i] = min(least[i], (keyed ^ (keyed >> np.uint64(32))).min())
    return least


def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingle_hashes(text) for text in frame.pop("text")]
        frame["size"] = [len(s) for s in sets]
        frame["tokens"] = [sampled_tokens(s).view(np.int64) for s in sets]
        yield frame


def shingle_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["shingles"] = [np.unique(shingle_hashes(text)).tobytes() for text in frame.pop("text")]
        yield frame


def in_groups(frames: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Groups of sorted rows with equal `columns`, whole even where they reach over frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[columns].to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        arrays = {c: frame[c].to_numpy() for c in frame.columns}
        for a, b in zip([0, *edges[:-1]], edges):
            yield {c: values[a:b] for c, values in arrays.items()}
        rest = frame.iloc[edges[-1] if len(edges) else 0 :]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest.columns}


def candidate_pairs(group: dict[str, np.ndarray], threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of a group, those others that its sampled tokens show to be near.

    A pair belongs to the first run in which it shares a bucket, so it comes once
    over all runs. The estimate is let off by over four standard deviations.
    """
    one, two, run = group["one"][0], group["two"][0], group["run"][0]
    left, right = np.flatnonzero(group["part"] == one), np.flatnonzero(group["part"] == two)
    if not len(left) or not len(right):
        return
    tokens, buckets = np.stack(group["tokens"]), np.stack(group["buckets"])[:, :run]
    agreed = TOKENS * threshold - 4.2 * math.sqrt(TOKENS * threshold * (1 - threshold))
    step = max(1, 4_000_000 // (TOKENS * len(right)))
    for k in range(0, len(left), step):
        rows = left[k : k + step]
        near = (tokens[rows][:, None] == tokens[right][None]).sum(axis=2) >= agreed
        if run:
            mine, theirs = buckets[rows][:, None], buckets[right][None]
            near &= ~((mine == theirs) & (mine != 0)).any(axis=2)
        if one == two:
            near &= rows[:, None] < right[None]
        for row, found in zip(rows, near):
            if found.any():
                yield row, right[found]


def find_near(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Texts that have a candidate in their group."""
    for group in in_groups(frames, ["bucket", "one", "two"]):
        if len(group["bucket"]) > 1:
            near = np.zeros(len(group["bucket"]), bool)
            for row, others in candidate_pairs(group, threshold):
                near[row] = near[others] = True
            if near.any():
                yield pd.DataFrame({c: group[c][near] for c in ("text_key", "bucket", "one", "two", "run", "part", "tokens", "buckets")})


def compare(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Count each text's links by exact similarity, and name the first text of those it is connected to in its group."""
    for group in in_groups(frames, ["bucket", "one", "two"]):
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        marked = np.zeros(numbers.max(initial=0) + 1, bool)
        links, head = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for row, others in candidate_pairs(group, threshold):
            marked[sets[row]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(marked[np.concatenate([sets[o] for o in others])], starts, dtype=np.int64)
            marked[sets[row]] = False
            linked = others[shared >= threshold * (sizes[row] + sizes[others] - shared) - 1e-9]
            links[row] += len(linked)
            links[linked] += 1
            heads = np.unique(head[np.append(linked, row)])
            if len(heads) > 1:
                head[np.isin(head, heads)] = heads[0]
        found = links > 0
        yield pd.DataFrame({"text_key": group["text_key"][found], "links": links[found], "head": group["text_key"][head[found]]})


def connect(edges: DataFrame) -> DataFrame:
    """Connected groups of `edges` (columns child, parent; each parent is less): every child with its group's least node.

    Each round points every node to its least parent's parent and links its other
    parents to that least one, until no pointer moves.
    """
    edges = save(edges.distinct(), "edges")
    while True:
        least = save(edges.groupBy("child").agg(F.min("parent").alias("parent")), "parents")
        above = least.select(F.col("child").alias("parent"), F.col("parent").alias("grand"))
        jumped = least.join(above, "parent", "left").select("child", F.coalesce("grand", "parent").alias("parent"), F.col("grand").isNotNull().alias("moved"))
        others = edges.join(least.select("child", F.col("parent").alias("least")), "child").where("parent <> least")
        hooked = others.select(F.col("parent").alias("child"), F.col("least").alias("parent"), F.lit(True).alias("moved"))
        state = save(jumped.union(hooked).distinct(), "pointers")
        if state.where("moved").isEmpty():
            return state.select("child", "parent")
        edges = state.select("child", "parent")


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is in `wanted`, and few others, without a shuffle of `rows`.

    The wanted keys are marked in a bitmap of 2**22 bits. It is half a megabyte
    at any input size; a fuller one only lets more rows pass.
    """
    spot = lambda: F.xxhash64(key).bitwiseAND(F.lit(2**22 - 1)) + 1
    bitmap = wanted.groupBy(F.bitmap_bucket_number(spot()).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot())).alias("bits"))
    rows = rows.withColumns({"bucket": F.bitmap_bucket_number(spot()), "at": F.bitmap_bit_position(spot()).cast("int")})
    marked = F.expr("(shiftright(CAST(conv(hex(substring(bits, at div 8 + 1, 1)), 16, 10) AS INT), at % 8) & 1) = 1")
    return rows.join(F.broadcast(bitmap), "bucket").where(marked).drop("bucket", "bits", "at")


def find_buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Each text's bucket in every run, where it is not alone: text_key, run, bucket, parts."""
    tokens = texts.where("size > 0").select("text_key", "size", F.posexplode(F.transform(F.slice("tokens", 1, runs), lambda t, k: F.struct(t.alias("first"), F.get("tokens", k + TOKENS // 2).alias("second")))).alias("run", "t"))
    paths = save(tokens.select("text_key", "size", "run", F.xxhash64("run", "t.first").alias("bucket"), F.xxhash64("run", "t.first", "t.second").alias("longer")), "paths")
    parts = F.greatest(F.ceil(F.count("*") / MOST_TEXTS), F.ceil(F.sum("size") / MOST_SHINGLES)).cast("int").alias("parts")
    several = lambda rows: save(rows.groupBy("bucket").agg(parts, F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    paths = paths.join(several(paths), "bucket")
    paths = save(paths.select("text_key", "size", "run", F.when(F.col("parts") > 1, F.col("longer")).otherwise(F.col("bucket")).alias("bucket")), "paths")
    return paths.join(several(paths), "bucket").select("text_key", "run", "bucket", "parts")


def with_text_key(rows: DataFrame) -> DataFrame:
    """Add `text_key`, which equal texts share; null for a null text."""
    return rows.withColumn("text_key", F.unhex(F.md5(F.encode("text", "UTF-8"))))


def join_texts(documents: DataFrame, key: str = "doc_id", threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Group the different texts of `documents` (columns `key`, text): one row per text that is not null.

    Columns: text_key; class_id and class_text, the least key among all texts
    connected by links and the text it belongs to; links, the number of other
    texts whose five-word shingles are similar by `threshold` or more (Jaccard).
    Texts of fewer than five words are compared as a whole, those without a word
    have no link. A null key counts as the largest.
    """
    # Splitting a large bucket needs a second shared token.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**2))
    if runs > TOKENS // 2:
        raise ValueError(f"a recall of {recall} at a similarity of {threshold} takes {runs} runs; {TOKENS // 2} are possible")
    named = with_text_key(documents.select(F.col(key).alias("key"), "text")).select("key", "text_key", "text")
    schema = "key {0}, text_key binary, size int, tokens array<long>".format(documents.schema[key].dataType.simpleString())
    sketched = save(named.where("text is not null").mapInPandas(sketch, schema), "sketches")
    texts = save(sketched.groupBy("text_key", "size", "tokens").agg(F.min("key").alias("first")), "texts")

    buckets = save(find_buckets(texts, runs), "text-buckets")
    per_text = buckets.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("by_run"), F.collect_list(F.struct("run", "bucket", "parts")).alias("all"))
    members = texts.select("text_key", "tokens").join(per_text, "text_key")
    members = members.select("text_key", "tokens", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.element_at("by_run", r), F.lit(0))).alias("buckets"), F.explode("all").alias("b"))
    members = members.select("text_key", "tokens", "buckets", "b.*", F.pmod(F.xxhash64("text_key"), "b.parts").cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = members.withColumn("other", other).select("text_key", "bucket", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "run", "part", "tokens", "buckets")
    grouped = lambda rows: rows.repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
    near = save(grouped(members).mapInPandas(lambda frames: find_near(frames, threshold), members.schema), "near")

    wanted = save(near.select("text_key").distinct(), "near-texts")
    sets = likely_among(named.select("text_key", "text"), wanted, "text_key").join(wanted, "text_key").dropDuplicates(["text_key"]).mapInPandas(shingle_sets, "text_key binary, shingles binary")
    compared = grouped(near.join(save(sets, "shingles"), "text_key")).mapInPandas(lambda frames: compare(frames, threshold), "text_key binary, links long, head binary")
    linked = save(compared, "links")

    # Nodes order by their least key, so that a group's least node names its class.
    node = F.struct(F.col("first").isNull().alias("last"), "first", "text_key").alias("node")
    nodes = texts.select("text_key", node)
    edges = linked.where("text_key <> head").join(nodes, "text_key").join(nodes.select(F.col("text_key").alias("head"), F.col("node").alias("head_node")), "head")
    classes = connect(edges.select(F.greatest("node", "head_node").alias("child"), F.least("node", "head_node").alias("parent")))
    links = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = classes.select(F.col("child.text_key").alias("text_key"), F.col("parent.first").alias("class_id"), F.col("parent.text_key").alias("class_text"))
    found = nodes.join(classes, "text_key", "left").join(links, "text_key", "left")
    joined = F.col("class_text").isNotNull()
    return found.select(
        "text_key",
        F.when(joined, F.col("class_id")).otherwise(F.col("node.first")).alias("class_id"),
        F.when(joined, F.col("class_text")).otherwise(F.col("text_key")).alias("class_text"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One row of each class of near duplicates, with all its columns: that of the class's least key.

    A row with a null text is like no other and stays.
    """
    texts = save(join_texts(documents, key, **options), "classes")
    heads = texts.where("text_key = class_text").select("text_key", F.col("class_id").alias("head_key"))
    rows = with_text_key(documents.select(F.struct("*").alias("row"), "text")).select("row", "text_key")
    kept = rows.join(heads, "text_key").where(F.col(f"row.{key}").eqNullSafe(F.col("head_key")))
    copies = save(with_text_key(documents.select(F.col(key).alias("head_key"), "text")).where("text is not null").groupBy("text_key", "head_key").count().where("count > 1"), "repeated-keys")
    once = kept
    if not copies.isEmpty():
        once = kept.join(copies, ["text_key"], "left_anti").union(kept.join(copies, ["text_key"], "left_semi").dropDuplicates(["text_key"]))
    return once.select("row.*").union(documents.where("text is null"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links to other texts."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    texts = save(join_texts(documents), "classes")
    rows = with_text_key(documents).select("doc_id", "text_key").join(texts, "text_key", "left")
    return rows.select("doc_id", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
