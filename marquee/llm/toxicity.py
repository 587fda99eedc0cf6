"""Toxicity: a linear classifier of character n-grams with naive Bayes scaling.

A text's features are the character n-grams (3 to 5 characters, with word edges
marked) that occur in it. Each is scaled by its log-count ratio between toxic
and clean texts before a logistic regression weighs it, so that rare but
telling n-grams count from the start. N-grams carry over to word forms that no
labelled text contains.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.llm.language_id import sample_by_class

WORD = r"[\p{L}\p{M}\p{N}]+"
SHORTEST, LONGEST = 3, 5
#: Features occur in this many word forms at least, and have a log ratio of this size.
LEAST_COUNT, LEAST_RATIO = 5, 1.0


def word_grams(word: str) -> set[str]:
    """All n-grams of one word with its edges marked."""
    marked = f" {word} "
    return {marked[i:i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - n + 1)}


def known_grams(weights: dict[str, float], texts: pd.Series) -> list[set[str]]:
    """For each text, the n-grams in it that ``weights`` has."""
    find, of = regex.compile(WORD).findall, lru_cache(1 << 17)(lambda word: word_grams(word) & weights.keys())
    return [set().union(*map(of, set(find((text or "").lower())))) for text in texts]


def _log_ratios(sample: DataFrame, most: int) -> dict[str, float]:
    """Naive Bayes log-count ratios of the ``most`` telling n-grams."""
    words = sample.select("toxic", "copies", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.sum(F.col("toxic") * F.col("copies")).alias("toxic"), F.sum((1 - F.col("toxic")) * F.col("copies")).alias("clean"))
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    every = [F.when(F.length("word") + 2 >= n, F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), lambda i: F.substring(marked, i, F.lit(n)))).otherwise(F.array().cast("array<string>")) for n in range(SHORTEST, LONGEST + 1)]
    grams = stored(counts.select("toxic", "clean", F.explode(F.array_distinct(F.concat(*every))).alias("gram")).groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_COUNT), "toxicity_grams")
    total = grams.agg(F.sum(F.col("toxic") + 1).alias("toxic"), F.sum(F.col("clean") + 1).alias("clean")).first()
    if not total.toxic:
        return {}
    ratio = F.log((F.col("toxic") + 1) / total.toxic) - F.log((F.col("clean") + 1) / total.clean)
    telling = grams.select("gram", ratio.alias("ratio"), (F.col("toxic") + F.col("clean")).alias("n")).where(F.abs("ratio") >= LEAST_RATIO)
    return {r.gram: r.ratio for r in telling.orderBy(F.desc(F.abs("ratio") * F.log("n")), "gram").limit(most).collect()}


def _fit(features: list[list[int]], toxic: np.ndarray, copies: np.ndarray, scale: np.ndarray, steps: int = 800) -> tuple[np.ndarray, float]:
    """Logistic regression over scaled features, each class weighing one half.

    The fewer texts there are, the more large weights cost.
    """
    penalty = 1 / max(1, copies.sum())
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.fromiter((i for f in features for i in f), int, len(row))
    value, share = scale[column], copies * np.where(toxic == 1, 0.5 / max(1, (toxic * copies).sum()), 0.5 / max(1, ((1 - toxic) * copies).sum()))
    # Step sizes follow the features' curvature (Adam), so rare ones learn as fast as frequent ones.
    theta, mean, square = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[column] * value, len(features)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(column, error[row] * value, len(scale)), error.sum())
        slope[:-1] += penalty * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1] * scale, float(theta[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic", texts_per_class: int = 4000) -> DataFrame:
    """Columns (text, toxic) of about ``texts_per_class`` labelled documents of each label.

    They are drawn from the labels alone, so only these few ids meet the texts.
    Labels without a document, with an id of NULL or another value than 0 and 1 don't count.
    """
    known = labels.select(F.col(id_col).alias("of"), F.col(toxic_col).cast("int").alias("toxic")).where("of is not null and toxic in (0, 1)")
    drawn = stored(sample_by_class(known, "toxic", F.col("of"), texts_per_class), "toxicity_labels")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), F.col("doc") == F.col("of")).select("text", "toxic")


def train(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", texts_per_class: int = 4000, most_features: int = 20_000) -> dict:
    """A model from labelled texts: {"weights": by n-gram, "bias"}.

    It learns from about ``texts_per_class`` whole texts of each label, 0 and 1,
    and keeps ``most_features`` n-grams at most; both bound what reaches the
    Spark driver. Rows with another label or none don't count; a NULL text is
    an empty one. Equal texts are handled once and weigh as often as they occur.
    Without both labels the model scores every text 0.
    """
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(toxic_col).cast("int").alias("toxic")).where("toxic in (0, 1)").groupBy("text", "toxic").agg(F.count("*").alias("copies"))
    sample = stored(sample_by_class(rows, "toxic", F.col("text"), texts_per_class), "toxicity_sample")
    if len(sample.select("toxic").distinct().collect()) < 2:
        return {"weights": {}, "bias": -30.0}
    ratios = _log_ratios(sample, most_features)
    index = {gram: i for i, gram in enumerate(ratios)}
    shared = sample.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([[shared.value[g] for g in found] for found in known_grams(shared.value, texts)])

    seen = sample.select("toxic", "copies", features("text").alias("found")).collect()
    weights, bias = _fit([r.found for r in seen], np.array([r.toxic for r in seen]), np.array([r.copies for r in seen]), np.array(list(ratios.values())))
    return {"weights": {g: float(w) for g, w in zip(ratios, weights)}, "bias": bias}


def score(model: dict, texts: pd.Series) -> pd.Series:
    """The probability from 0 to 1 that each text is toxic; NULL counts as empty."""
    weights = model["weights"]
    margin = np.array([sum(weights[g] for g in found) for found in known_grams(weights, texts)], float) + model["bias"]
    return pd.Series(1 / (1 + np.exp(-np.clip(margin, -700, 700))))


def toxicity_column(docs: DataFrame, model: dict, text_col: str = "text") -> Column:
    """``score`` as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return score(shared.value, texts)

    return of(docs[text_col])
