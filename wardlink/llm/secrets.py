"""Find and mask secrets in texts with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams that
every match must contain. Posting lists of these trigrams are intersected, and
only the texts that remain are searched with the expression itself. A rule
without such trigrams is run over every text. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.session import new_scratch_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: `pattern` finds it, `value` names the group whose length must be `least` or more.

    `masked` finds the same texts for masking, with the length in the pattern.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    masked: str = ""


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{})"""

#: Runs of one class of characters are matched whole, so a least length in the
#: pattern finds what a later length check would leave. A short assignment
#: takes its characters from the search before it is dropped, so it is checked later.
RULES = (
    Rule("assign", ASSIGNMENT.format("+"), value=2, least=6, masked=ASSIGNMENT.format("{6,}")),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

MOST_ALTERNATIVES = 64


def finite_strings(items) -> set[str] | None:
    """All lower-case strings that a parsed expression can match, or None if they are many."""
    found = {""}
    for name, value in items:
        kind = str(name)
        if kind == "LITERAL":
            part = {chr(value).lower()}
        elif kind == "IN" and all(str(n) == "LITERAL" for n, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind == "SUBPATTERN":
            part = finite_strings(value[-1])
        elif kind == "BRANCH":
            branches = [finite_strings(b) for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind == "MAX_REPEAT" and value[1] == 1:
            part = finite_strings(value[2])
            part = part if part is None or value[0] else part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match holds, in lower case: for each entry, all trigrams of at least one of its sets.

    An empty list says that nothing is sure and every text must be searched.
    """
    items, query, begin = list(regex_parser.parse(pattern)), [], 0
    while begin < len(items):
        end = len(items)
        while end > begin and (strings := finite_strings(items[begin:end])) is None:
            end -= 1
        if end > begin and min(map(len, strings)) >= 3:
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append(sorted((s for s in sets if not any(t < s for t in sets)), key=sorted))
        begin = max(end, begin + 1)
    return query


def write_postings(texts: DataFrame, trigrams: list[str], path: str) -> None:
    """Write the inverted index of `texts` (column text): one row per trigram of `trigrams` and text that holds it.

    A text is named by a 64-bit hash, so copies share their postings; should two
    texts share a hash, both are searched.
    """
    lower = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]))
    texts.select(F.xxhash64("text").alias("text_hash"), F.explode(held).alias("trigram")).distinct().write.parquet(path)


def intersect_postings(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Texts that satisfy at least one rule's trigram query, with the kinds they may hold."""
    both, either = lambda a, b: a & b, lambda a, b: a | b
    holds = lambda trigrams: F.size(F.array_except(F.array(*map(F.lit, sorted(trigrams))), "trigrams")) == 0
    kinds = [F.when(reduce(both, [reduce(either, map(holds, sets)) for sets in query]), F.lit(kind)) for kind, query in queries.items()]
    lists = postings.groupBy("text_hash").agg(F.collect_set("trigram").alias("trigrams"))
    return lists.select("text_hash", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def add_spans(rows: DataFrame, rule: Rule, wanted: Column) -> DataFrame:
    """Add the rule's leftmost matches that do not overlap as an array column named by its kind.

    Each match starts after the texts between the matches and the matches before
    it; both are summed in groups of 256, so a text with very many matches does
    not cost the square of their number.
    """
    pattern, group = F.lit(rule.pattern), 256
    rows = rows.withColumn("hit", wanted & F.col("text").rlike(rule.pattern))
    lengths = lambda texts: F.transform(texts, F.length)
    rows = rows.withColumns(
        {
            "found": F.when(F.col("hit"), lengths(F.regexp_extract_all("text", pattern, 0))),
            "values": F.when(F.col("hit"), lengths(F.regexp_extract_all("text", pattern, rule.value))),
            "between": F.when(F.col("hit"), lengths(F.split("text", rule.pattern))),
        }
    )
    rows = rows.withColumn("steps", F.zip_with("between", "found", lambda a, b: a + F.coalesce(b, F.lit(0))))
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    sums = F.transform(F.sequence(F.lit(0), F.floor(F.size("steps") / group).cast("int")), lambda k: total(F.slice("steps", k * group + 1, group)))
    rows = rows.withColumn("sums", F.when(F.col("hit"), sums))
    rows = rows.withColumn("bases", F.aggregate("sums", F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))))

    def span(length: Column, k: Column) -> Column:
        first = F.floor(k / group).cast("int")
        end = F.get("bases", first) + total(F.slice("steps", first * group + 1, k % group + 1))
        return F.struct((end - length).alias("start"), end.alias("end"), F.get("values", k).alias("size"))

    kept = F.filter(F.transform("found", span), lambda s: s["size"] >= rule.least)
    return rows.withColumn(rule.kind, F.coalesce(kept, F.array())).drop("hit", "found", "values", "between", "steps", "sums", "bases")


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `secrets` to each row of `documents` (column text): an array of kind, start and end in order.

    Positions count code points, the end is exclusive; secrets are ordered by
    start, then by the order of the rules. A null text has none. An input column
    named `secrets` is replaced; all others are kept, whatever their names.
    """
    spark = documents.sparkSession
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    rows = documents.drop("secrets").select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    if queries:
        index, candidates = new_scratch_path(spark, "trigram-postings"), new_scratch_path(spark, "secret-candidates")
        write_postings(rows, sorted({t for query in queries.values() for sets in query for s in sets for t in s}), index)
        intersect_postings(spark.read.parquet(index), queries).write.parquet(candidates)
        rows = rows.join(spark.read.parquet(candidates), "text_hash", "left")
    for rule in rules:
        rows = add_spans(rows, rule, F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if rule.kind in queries else F.lit(True))

    def named(k: int, rule: Rule) -> Column:
        return F.transform(rule.kind, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("rule"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    spans = [named(k, rule) for k, rule in enumerate(rules)]
    secrets = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("row.*", secrets.alias("secrets"))


def mask_secrets(found: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace the secrets in the text of the rows that `find_secrets` has marked, and drop its column."""
    masked = reduce(lambda text, rule: F.regexp_replace(text, rule.masked or rule.pattern, mask), rules, F.col("text"))
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets of every document; `spans` lists kind:start:end, comma-joined."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    listed = found.select("doc_id", *[number(rule.kind) for rule in RULES], spans.alias("spans"))
    return listed.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("spans", "UTF-8"), 256).alias("base_sha256"), "spans")
