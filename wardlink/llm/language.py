"""Language identification in two steps: the family first, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed letter
trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Language families by language code; a language that is not listed is a family of its own.
FAMILIES = {"en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "fr": "romance", "es": "romance", "it": "romance", "pt": "romance"}

#: True for code points of letters.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_trigrams(text: str, size: int) -> np.ndarray | None:
    """Unit vector of hashed letter trigrams, runs of other characters read as one blank; None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTERS[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(32 - size.bit_length() + 1), minlength=size))
    return counts / np.linalg.norm(counts)


@dataclass
class Duel:
    """A linear machine whose margin is positive for `first` and negative for `second`."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


def winner(vector: np.ndarray, duels: list[Duel], names: list[str]) -> tuple[str, float]:
    """The name that wins most duels, ties to the larger total margin, and its confidence in its closest one."""
    if len(names) == 1:
        return names[0], 1.0
    wins, margins, closest = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0), dict.fromkeys(names, np.inf)
    for duel in duels:
        margin = float(vector @ duel.weights) + duel.intercept
        for name, m in ((duel.first, margin), (duel.second, -margin)):
            wins[name] += m > 0
            margins[name] += m
            closest[name] = min(closest[name], m)
    best = max(names, key=lambda name: (wins[name], margins[name]))
    return best, 1 / (1 + np.exp(-2 * closest[best]))


@dataclass
class LanguageModel:
    """Trained duels between families and, by family, between its languages."""

    size: int
    families: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]

    def predict(self, text: str | None) -> tuple[str, float]:
        vector = letter_trigrams(text, self.size) if text else None
        if vector is None or not self.families:
            return UNDETERMINED, 0.0
        family, sure = winner(vector, self.between, sorted(self.families))
        language, surer = winner(vector, self.within[family], self.families[family])
        return language, min(sure, surer)


def fit_duels(rows: DataFrame, column: str, names: list[str]) -> list[Duel]:
    """One support vector machine for each pair of values of `column`."""
    duels = []
    for first, second in combinations(names, 2):
        pair = rows.where(F.col(column).isin(first, second)).select("features", (F.col(column) == first).cast("double").alias("label"))
        machine = LinearSVC(maxIter=20, regParam=1e-3, standardization=False).fit(pair)
        duels.append(Duel(first, second, machine.coefficients.toArray(), machine.intercept))
    return duels


def train(labelled: DataFrame, key: str = "doc_id", per_language: int = 500, size: int = 2048, families: dict[str, str] = FAMILIES) -> LanguageModel:
    """Fit the machines on a bounded sample of `labelled` (columns `key`, text, lang).

    About `per_language` rows of each language are chosen by a hash of their key,
    spread over the whole table; their texts are read whole. Rows without a text,
    a letter or a language are not learned from. Without any labelled row the
    model calls every text undetermined.
    """
    labelled = labelled.where("lang is not null and text is not null").select(F.xxhash64(key, "text").alias("draw"), "text", "lang")
    # One small row per language.
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(size, {}, [], {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]

    def featurise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = [letter_trigrams(text, size) for text in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "trigrams": vectors})[[v is not None for v in vectors]]

    family_of = {lang: families.get(lang, lang) for lang in counts}
    family = F.create_map(*[F.lit(x) for pair in family_of.items() for x in pair])[F.col("lang")]
    chosen = labelled.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select("text", "lang").mapInPandas(featurise, "lang string, trigrams array<double>")
    rows = rows.select("lang", family.alias("family"), array_to_vector("trigrams").alias("features")).repartition(4).persist()
    try:
        members: dict[str, list[str]] = {}
        for row in sorted(rows.select("lang", "family").distinct().collect()):
            members.setdefault(row["family"], []).append(row["lang"])
        between = fit_duels(rows, "family", sorted(members))
        return LanguageModel(size, members, between, {f: fit_duels(rows, "lang", langs) for f, langs in members.items()})
    finally:
        rows.unpersist()


def predict(model: LanguageModel, text: Column) -> Column:
    """Struct of `lang_pred` and `score` (0 to 1) for a text; `und` and 0 if it is null or has no letter."""

    @F.pandas_udf("lang_pred string, score double")
    def language_of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return language_of(text)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that is kept from training; a null key does so as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every whole document, learned from three of four id folds."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held = held_out("doc_id", 4, 2)
    model = train(documents.where(~held))
    return documents.select("doc_id", held.alias("held_out"), predict(model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
