"""A quality score learned from preferences between documents.

Bradley-Terry: a document that is labelled good should beat one that is labelled bad, with probability
``sigmoid(score difference)``. Scores are linear in a few measures of the text, so the fit is a logistic
regression without intercept on differences of measures. The cut between good and bad lies at the
quantile of the training scores that equals the share of bad labels, and is where the score is 0.5.

``score_documents`` measures each text once. The model and the cut are fitted on all labelled rows. Null and
empty texts are measured as texts without words and get a score as well. Labels that are null count as missing.
Without both good and bad labels every score is 0.5.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.quality_rules import STOP_WORDS, SYMBOLS
from labelflow.llm.staging import staged
from labelflow.llm.text import words


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``x``, the measures that a score is made of, each roughly between 0 and 1."""
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.greatest(F.size("_words"), F.lit(1))
    return docs.withColumn("_words", words(F.col(text))).withColumn("x", F.array(
        F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))) / n,
        F.least(F.regexp_count(body, F.lit(SYMBOLS)) / n, F.lit(1.0)),
        F.least(F.regexp_count(body, F.lit(r"[A-Z]{2}")) / n, F.lit(1.0)),
        F.least(F.char_length(body) / n / 20, F.lit(1.0)),
        F.size(F.array_distinct("_words")) / n,
        F.least(F.log1p(F.size("_words").cast("double")) / 10, F.lit(1.0)),
        (F.size("_words") < 20).cast("double"),
    )).drop("_words")


def preference_pairs(measured: DataFrame) -> DataFrame:
    """Differences between good and bad rows that share a hashed slot, half of them turned round.

    The number of slots grows with the rows, so each good row meets a few bad ones and pairs stay in
    proportion to the rows.
    """
    slots = F.lit(max(1, measured.count() // 8))
    rows = measured.withColumn("slot", F.pmod(F.xxhash64("doc_id", "x"), slots))
    good = rows.where("quality = 1").select("slot", F.col("x").alias("a"))
    bad = rows.where("quality = 0").select("slot", F.col("x").alias("b"))
    turned = F.pmod(F.xxhash64("a", "b"), F.lit(2))
    return good.join(bad, "slot").select(
        turned.cast("double").alias("label"),
        array_to_vector(F.zip_with("a", "b", lambda a, b: (a - b) * (2 * turned - 1))).alias("features"))


def _raw(weights: list[float]) -> Column:
    return sum((F.get("x", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))


def fit_preferences(measured: DataFrame) -> tuple[list[float], float]:
    """Weights of the measures and the cut, from rows with doc_id, ``x`` and ``quality`` (0 or 1)."""
    size = len(measured.select("x").first()["x"]) if measured.limit(1).count() else 0
    labelled = staged(measured.where("quality in (0, 1)").select("doc_id", "x", "quality"), "labelled")
    good, bad = (labelled.where(f"quality = {q}").count() for q in (1, 0))
    if not good or not bad:
        return [0.0] * size, 0.0
    model = LogisticRegression(fitIntercept=False, regParam=1e-3).fit(preference_pairs(labelled))
    weights = [float(w) for w in model.coefficients]
    # the scores on both sides of the cut: as many rows lie below it as are labelled bad
    sides = F.percentile_approx(_raw(weights), [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)], 100_000)
    low, high = labelled.agg(sides).first()[0]
    return weights, (low + high) / 2


def score_documents(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to doc_id.

    ``labels`` holds the rows to learn from: doc_id and quality.
    """
    measured = staged(text_measures(docs.select("doc_id", text), text).drop(text), "measures")
    weights, cut = fit_preferences(measured.join(labels.select("doc_id", "quality"), "doc_id"))
    score = 1 / (1 + F.exp(-(_raw(weights) - cut)))
    return measured.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
