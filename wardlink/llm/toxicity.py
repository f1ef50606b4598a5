"""Score toxicity by class-conditional Kneser-Ney models of words.

One model is learned from toxic texts and one from ordinary texts. Both count a
word by the texts that hold it, and back off to the same continuation counts: in
how many texts of the whole corpus the word occurs. A word that is rare in either
class is thus judged alike by both. A text's two log-likelihoods are compared per
word over its most telling words, so a long text does not hide an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.language import held_out
from wardlink.llm.near_duplicates import likely_among, save
from wardlink.llm.shingles import find_words

#: Texts taken off each word's count in a class and given to the shared counts.
DISCOUNT = 2
#: How many of a text's words count, and the steps of the scale on which ratios are judged.
TELLING, STEP = 3, 0.1


def count_words(texts: DataFrame) -> DataFrame:
    """In how many of the texts each word occurs: columns word (a 64-bit hash) and n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = np.concatenate([np.unique(find_words(text)[0]) for text in frame["text"]] or [np.empty(0, np.uint64)])
            words, n = np.unique(words, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return texts.where("text is not null").select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words (`other` for those not listed), and the share of toxic texts by a text's ratio."""

    words: np.ndarray
    ratios: np.ndarray
    other: float
    levels: np.ndarray
    shares: np.ndarray

    def compare(self, text: str | None) -> float:
        """Mean log-likelihood ratio per word over the text's most telling words; 0 without words."""
        words = find_words(text or "")[0].view(np.int64)
        if not len(words):
            return 0.0
        ratios = np.full(len(words), self.other)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            ratios = np.where(self.words[place] == words, self.ratios[place], self.other)
        return float(np.partition(ratios, -TELLING)[-TELLING:].mean() if len(ratios) > TELLING else ratios.mean())

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic; higher ratios always score a little higher."""
        ratio = self.compare(text)
        return float(np.clip(0.98 * np.interp(ratio, self.levels, self.shares) + 0.02 / (1 + np.exp(-ratio)), 0, 1))


def compare_classes(spread: DataFrame, ordinary: DataFrame, toxic: DataFrame) -> ToxicityModel:
    """Log-likelihood ratio of every word, given its counts over all texts and in each class.

    Words whose counts the discount uses up in both classes have one ratio in
    common and are not listed, so the list is bounded by the labelled texts.
    """
    counts = ordinary.withColumnRenamed("n", "n0").join(toxic.withColumnRenamed("n", "n1"), "word", "full").na.fill(0, ["n0", "n1"])
    counts = save(counts, "class-words")
    sums = counts.agg(*[F.sum(f(c)).alias(f"{name}{c}") for c in ("n0", "n1") for name, f in (("all_", F.col), ("saved_", lambda c: F.least(F.col(c), F.lit(DISCOUNT))))]).first()
    nothing = np.empty(0)
    if not sums["all_n0"] or not sums["all_n1"]:
        return ToxicityModel(nothing, nothing, 0.0, np.zeros(1), np.zeros(1))
    everything = spread.agg(F.sum("n")).first()[0]
    listed = counts.where(F.greatest("n0", "n1") > DISCOUNT).join(spread, "word").orderBy("word").toPandas()
    shared = listed["n"].to_numpy() / everything
    likelihood = {c: np.log((np.maximum(listed[c].to_numpy() - DISCOUNT, 0) + sums[f"saved_{c}"] * shared) / sums[f"all_{c}"]) for c in ("n0", "n1")}
    other = np.log(sums["saved_n1"] / sums["all_n1"]) - np.log(sums["saved_n0"] / sums["all_n0"])
    return ToxicityModel(listed["word"].to_numpy(), likelihood["n1"] - likelihood["n0"], float(other), np.zeros(1), np.zeros(1))


def train(documents: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """Learn from `labelled` (columns text and toxic, 0 or 1), which are some of `documents` (column text).

    Four of five labelled texts, chosen by a hash, are counted; the fifth shows
    which share of texts is toxic at each ratio. The shared counts cover all
    documents. Null texts and labels are left out; without labels of both kinds
    every text scores alike.
    """
    labelled = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    judged = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    ordinary, toxic = (count_words(labelled.where(~judged & (F.col("toxic") == label))) for label in (0, 1))
    model = compare_classes(save(count_words(documents), "corpus-words"), ordinary, toxic)

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        return texts.map(model.compare).astype("float64")

    level = (F.round(ratio("text") / STEP) * STEP).alias("level")
    # Ratios are logarithms of chances, so their levels are few at any input size.
    steps = save(labelled.where(judged).select(level, "toxic").groupBy("level").agg(F.avg("toxic").alias("share"), F.count("*").cast("double").alias("n")), "toxic-shares")
    if steps.isEmpty():
        return model
    fitted = IsotonicRegression(featuresCol="level", labelCol="share", weightCol="n").fit(steps)
    return replace(model, levels=fitted.boundaries.toArray(), shares=fitted.predictions.toArray())


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of a text; null and empty texts score as one without any sign."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str, least: float = 0.7, most_labelled: int = 50_000) -> DataFrame:
    """Toxicity of every whole document, learned from the labels of two of three id folds.

    Of these labels about `most_labelled` are used, chosen by a hash of their id.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held = held_out("doc_id", 3, 1)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most_labelled / max(most_labelled, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = likely_among(documents.where(~held).select("doc_id", "text"), labels, "doc_id")
    model = train(documents, save(texts.join(labels, "doc_id").select("text", "toxic"), "labelled-texts"))
    scored = documents.select("doc_id", held.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
