"""Language identification: known words first, shorter and shorter n-grams next.

A word that the model knows adds its log frequency in every language. A word
that it doesn't know is scored by its longest character n-grams that are known:
four letters, then three, two and one, with the word's edges marked.

Training counts words and n-grams in Spark over a bounded sample of labelled
texts, so the model has a bounded size and its cost doesn't grow with the corpus.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

WORD = r"\p{L}[\p{L}\p{M}]*"
#: What stands before a word, so that marks without a letter belong to no word.
BETWEEN_WORDS = r"[^\p{L}\p{M}]\P{L}*"
LONGEST = 4
UNKNOWN = "und"
#: Added to every count.
SMOOTHING = 0.1
#: Characters scored at a time; a longer text is scored by itself.
BLOCK = 1 << 21


def sample_by_class(rows: DataFrame, class_col: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all if there are fewer.

    Rows are chosen by a hash of ``key``, so equal keys share their fate and
    reruns agree.
    """
    shares = rows.groupBy(F.col(class_col).alias("class_")).agg((F.lit(1e6) * per_class / F.count("*")).alias("share_"))
    chosen = rows.join(F.broadcast(stored(shares, "class_shares")), F.col(class_col) == F.col("class_"))
    return chosen.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.col("share_")).drop("class_", "share_")


def _frequencies(words: DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` frequent keys of each size and language: (size, lang, key, n, total).

    Keys of size 0 are whole words, the others n-grams of that many characters.
    All sizes are counted in one job. ``words`` holds (lang, key, n).
    """
    marked = F.concat(F.lit(" "), "key", F.lit(" ")).alias("marked")
    starts = words.select("lang", "n", marked, F.explode(F.sequence(F.lit(1), F.length("key") + 2)).alias("start"))
    at = [F.struct(F.lit(size).alias("size"), F.substring("marked", F.col("start"), F.lit(size)).alias("key")) for size in range(1, LONGEST + 1)]
    grams = starts.select("lang", "n", F.inline(F.array(*at))).where(F.length("key") == F.col("size"))
    counts = words.select(F.lit(0).alias("size"), "lang", "key", "n").unionByName(grams).groupBy("size", "lang", "key").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("size", "lang")
    rank = F.row_number().over(group.orderBy(F.desc("n"), "key"))
    ranked = counts.select("size", "lang", "key", "n", F.sum("n").over(group).alias("total"), rank.alias("rank"))
    return ranked.where(F.col("rank") <= most).drop("rank").toArrow().to_pandas()


def _scores(found: pd.DataFrame, langs: list[str]) -> tuple[pd.Index, np.ndarray]:
    """The keys of one size, and a row of log frequencies by language for each."""
    row, keys = pd.factorize(found["key"])
    column, totals = np.searchsorted(langs, found["lang"]), np.ones(len(langs))
    totals[column] = found["total"]
    scores = np.tile(np.log(SMOOTHING / (totals + SMOOTHING * len(keys))), (len(keys), 1))
    scores[row, column] += np.log((found["n"] + SMOOTHING) / SMOOTHING)
    return pd.Index(keys), scores


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 2000, keys_per_language: int = 20_000) -> dict:
    """A model from labelled texts; rows without a language or text don't count.

    It learns from about ``texts_per_language`` whole texts of each language and
    keeps that many (``keys_per_language``) of its most frequent words, and of
    its n-grams of each length. Without labelled texts the model is empty.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sample = sample_by_class(rows, "lang", F.col("text"), texts_per_language)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("key"))
    words = stored(words.groupBy("lang", "key").agg(F.count("*").alias("n")), "language_words")
    found = _frequencies(words, keys_per_language)
    langs = sorted(found["lang"].unique())
    keys, scores = zip(*(_scores(found[found["size"] == size], langs) for size in range(LONGEST + 1)))
    first = np.cumsum([0, *map(len, keys)]).tolist()
    grams = [dict(zip(k, range(at, at + len(k)))) for k, at in zip(keys[1:], first[1:])]
    return {"langs": langs, "words": pa.array(keys[0], pa.large_string()), "grams": grams, "scores": np.concatenate(scores)}


def back_off(model: dict, word: str) -> list[int]:
    """Rows of the longest n-grams of an unknown word that the model knows."""
    marked = f" {word} "
    for n in range(LONGEST, 0, -1):
        table = model["grams"][n - 1]
        if found := [table[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in table]:
            return found
    return []


def _sums(scores: np.ndarray, rows: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """The sum of the score rows of every owner."""
    return np.stack([np.bincount(owner, column[rows], owners) for column in scores.T], axis=1)


def identify(model: dict, texts: pd.Series) -> pd.DataFrame:
    """The likeliest language of each text and its probability from 0 to 1.

    An unknown word scores the mean of its n-grams. NULL texts, texts without a
    letter and texts scored by an empty model give (``und``, 0). Of equal scores
    the first language in order wins.
    """
    if not model["langs"]:
        return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
    block = texts.str.len().fillna(0).cumsum().to_numpy(int) // BLOCK
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return pd.concat([_identify_block(model, texts.iloc[start:end]) for start, end in pairwise(edges)], ignore_index=True)


def _identify_block(model: dict, texts: pd.Series) -> pd.DataFrame:
    """``identify`` for texts whose words fit into memory together."""
    lowered = pc.utf8_lower(pa.array(texts, pa.large_string()).fill_null(""))
    pieces = pc.split_pattern_regex(pc.utf8_replace_slice(lowered, 0, 0, " "), BETWEEN_WORDS)
    words, owner = pieces.flatten(), pc.list_parent_indices(pieces)
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), owner.filter(filled).to_numpy()

    row = pc.index_in(words, value_set=model["words"])
    unknown = words.filter(row.is_null()).dictionary_encode()
    grams = [back_off(model, word) for word in unknown.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, grams), int, len(grams))
    means = _sums(model["scores"], np.fromiter(chain.from_iterable(grams), int, sizes.sum()), np.repeat(np.arange(len(grams)), sizes), len(grams)) / np.maximum(sizes, 1)[:, None]
    rows = row.fill_null(-1).to_numpy().copy()
    rows[rows < 0] = len(model["words"]) + unknown.indices.to_numpy()
    total = _sums(np.concatenate([model["scores"][:len(model["words"])], means]), rows, owner, len(texts))

    share = 1 / np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -700)).sum(axis=1)
    worded = np.bincount(owner, minlength=len(texts)) > 0
    return pd.DataFrame({"lang": np.where(worded, np.array(model["langs"], object)[total.argmax(axis=1)], UNKNOWN), "score": np.where(worded, share, 0.0)})


def language_column(docs: DataFrame, model: dict, text_col: str = "text") -> Column:
    """``identify`` as a column of ``docs``: struct(lang, score)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return identify(shared.value, texts)

    return of(docs[text_col])
