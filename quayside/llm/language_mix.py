"""Languages of a document as a mixture of character n-gram models.

Every language gets a trigram distribution, counted by Spark over labelled
documents.  For a document, expectation-maximisation finds the proportions of
languages that explain its trigrams best.  Languages join the mixture, largest
share first, while they raise the likelihood by more than a penalty, so a
document in one language isn't given traces of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Trigrams are counted in this many hashed classes, which bounds the model's size per language.
BUCKETS = 1 << 16
#: About so many labelled documents a language are learned from.
TRAIN_DOCS = 2000
STEPS = 12

# Letters stay, all else is one separator.  Characters above the basic plane are too many for a table and rare.
_LETTERS = np.array([code if chr(code).isalpha() else 32 for code in range(1 << 16)], "uint32")


def trigrams(text: str) -> np.ndarray:
    """Hashed classes of the text's letter trigrams, words being set apart by one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    high = codes[codes >= 1 << 16]
    codes = np.where(codes < 1 << 16, _LETTERS[codes & 0xFFFF], codes)
    if len(high):
        codes = np.where(np.isin(codes, [code for code in np.unique(high) if not chr(code).isalpha()]), np.uint32(32), codes)
    codes = codes[(codes != 32) | np.append(True, codes[:-1] != 32)]
    if len(codes) < 3:
        return np.zeros(0, "uint16")
    mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype("uint16")


def count_trigrams(docs: DataFrame) -> DataFrame:
    """lang, bucket and n over labelled documents; each task sends one row per class it has met."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals.setdefault(lang, np.zeros(BUCKETS, "int64"))
                totals[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, counts in totals.items():
            met = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": met, "n": counts[met]})

    return (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram probabilities (a row each) from about ``train_docs`` documents a language.

    The sample follows a hash of doc_id, so it is the same in every run.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("of"))
    of = sizes.agg(F.map_from_entries(F.collect_list(F.struct("lang", "of")))).scalar()  # an entry a language; no text is moved
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.withColumn("of", of).where(chance * F.col("of")[F.col("lang")] < train_docs)
    counts = count_trigrams(sample).toPandas()  # at most BUCKETS rows a language
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    table[counts["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy("int64"),
          counts["bucket"].to_numpy("int64")] += counts["n"].to_numpy()
    return langs, (table / table.sum(1, keepdims=True)).astype("float32")


def _shares(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of a mixture's parts by expectation-maximisation, and the log-likelihood."""
    shares = np.full(len(likelihood), 1 / len(likelihood), "float32")
    for _ in range(STEPS if len(likelihood) > 1 else 0):
        shares = shares * (likelihood @ (1 / (shares @ likelihood))) / likelihood.shape[1]
    return shares, float(np.log(shares @ likelihood).sum(dtype="float64"))


def mixture(text: str, table: np.ndarray) -> tuple[list[int], list[float]]:
    """Languages (rows of ``table``) in a text and their shares, the largest first."""
    found = trigrams(text)
    if not len(found) or not len(table):
        return [], []
    likelihood = table[:, found]
    order = np.argsort(-_shares(likelihood)[0], kind="stable")
    penalty = 3 * np.log(len(found)) / 2  # neighbouring trigrams share letters, so three count as one
    best, at = ([0], np.ones(1)), _shares(likelihood[order[:1]])[1]
    for size in range(2, len(order) + 1):
        shares, fit = _shares(likelihood[order[:size]])
        if fit - penalty <= at:
            break
        best, at = (list(range(size)), shares), fit - penalty
    ranked = sorted(zip(-best[1], best[0]))
    return [int(order[i]) for _, i in ranked], [min(1.0, -float(share)) for share, _ in ranked]


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """doc_id, lang_pred, score, languages and shares from the text alone.

    ``lang_pred`` has the largest share, which is the score.  A null, empty or
    letterless text is ``und`` with score 0 and no languages, and so is every
    text if the model has learned nothing.  Every row is judged on its own, so
    repeated rows and null identifiers stay; other columns are ignored.
    """
    langs, table = model
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                which, shares = mixture(text or "", table)
                rows.append((langs[which[0]] if which else "und", shares[0] if which else 0.0,
                             [langs[i] for i in which], shares))
            out = pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "shares"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {id_type}, lang_pred string, score double, languages array<string>, shares array<double>")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts)) == part


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents after learning from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict_languages(docs, train(docs.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "languages", "shares")
