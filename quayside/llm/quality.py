"""Quality classifier: how well a language model of trusted text predicts a document.

An interpolated n-gram model with modified Kneser-Ney discounts is counted over
documents that people rated as good.  Spark aggregates the n-grams and joins
each order's counts, sharded by n-gram, with those of the next lower order.  The
finished table is small, since the trusted sample is bounded; tasks read it from
the shared folder and look up the n-grams of a batch of documents at once.

A document is rejected if its perplexity is above what nearly all trusted
documents of its language have, or would have if there were more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quayside.llm.id_lists import text_slices
from quayside.llm.scratch import Scratch
from quayside.llm.word_hashes import free_text_memory, hash_words, mix, slices

ORDER = 3
#: About so many trusted documents are learned from.
TRAIN_DOCS = 3000
#: Share of a language's trusted documents that the threshold lets pass.
TRUSTED_SHARE = 0.995
#: The same share of a normal distribution lies below so many standard deviations.
TAIL = 2.576
#: A language's own quantile and spread count as much as the estimates once they rest on so many documents.
QUANTILE_DOCS, SPREAD_DOCS = 1000, 20
#: Spread of log perplexity that is assumed, as if seen in a few documents.
USUAL_SPREAD, USUAL_DOCS = 0.3, 3
#: Stands for every word that the trusted sample has only once, or not at all.
UNKNOWN = 0


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_id of documents rated good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """gram (array of word hashes) and n: all n-grams of a length, and shorter ones at the start of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in slices(texts, 1 << 18):  # n-grams as lists take much memory
                words, starts = hash_words(texts[first:last])
                words = words.astype("int64").tolist()
                grams = [words[max(start, at - order + 1):at + 1]
                         for start, end in zip(starts[:-1], starts[1:]) for at in range(start, end)]
                yield pd.DataFrame({"gram": grams})

    return docs.where("text is not null").select("text").mapInPandas(count, "gram array<long>").groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"))


def _discounts(grams: DataFrame) -> Column:
    """The amount taken from an n-gram's count, by the counts of counts."""
    n1, n2, n3, n4 = (max(1, x or 0) for x in grams.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    one, two, more = (min(i, max(0.1, i - (i + 1) * y * b / a)) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def train(docs: DataFrame, order: int = ORDER) -> str:
    """Estimate the model on ``docs`` and return the folder of its table.

    Rows: gram, log_p (log10 probability of its last word after the others) and
    log_rest (log10 of what is left to unseen words after the gram; null if
    nothing was seen after it).
    """
    scratch = Scratch(docs.sparkSession, "ngrams")
    stored = scratch.store
    raw = stored(count_ngrams(docs, order), "raw")
    once = raw.groupBy(F.element_at("gram", -1).alias("word")).agg(F.sum("n").alias("n")).where("n > 1").select("word")
    known = stored(once, "known")
    # Replace rare words, place by place.
    for at in range(1, order + 1):
        word = F.try_element_at("gram", F.lit(at))
        raw = (raw.withColumn("word", word).join(known.withColumn("kept", F.lit(True)), "word", "left")
               .select(F.when(word.isNull() | F.col("kept"), F.col("gram")).otherwise(
                   F.concat(F.slice("gram", 1, at - 1), F.array(F.lit(UNKNOWN).cast("long")),
                            F.slice("gram", F.lit(at + 1), F.lit(order)))).alias("gram"), "n"))
    counts = {order: raw.groupBy("gram").agg(F.sum("n").alias("n"))}
    tables = {}
    for size in range(order, 0, -1):
        full = stored(counts[size], f"counts-{size}")
        tables[size] = full.where(F.size("gram") == size)
        if size > 1:  # lower orders count in how many contexts a gram occurs
            counts[size - 1] = full.select(F.when(F.size("gram") < size, F.col("gram")).otherwise(
                F.slice("gram", 2, size - 1)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    lower, finished = None, []
    for size in range(1, order + 1):
        grams = tables[size].withColumn("cut", _discounts(tables[size])).withColumn("context", F.slice("gram", 1, size - 1))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"))
        joined = grams.join(contexts, "context")
        if lower is None:
            types = max(1, tables[1].count())
            below = joined.withColumn("below", F.lit(1 / types))
        else:
            below = joined.withColumn("suffix", F.slice("gram", 2, size - 1)).join(
                lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix", "left")
        p = (F.col("n") - F.col("cut") + F.col("rest") * F.coalesce("below", F.lit(1e-7))) / F.col("total")
        rest = contexts.select(F.col("context").alias("gram"), F.log10(F.col("rest") / F.col("total")).alias("log_rest"))
        if finished:
            finished[-1] = finished[-1].join(rest, "gram", "left")
        lower = stored(below.select("gram", p.alias("p")), f"order-{size}")
        finished.append(lower.select("gram", F.log10("p").alias("log_p")))
    finished[-1] = finished[-1].withColumn("log_rest", F.lit(None).cast("double"))
    for size, table in enumerate(finished, 1):
        table.write.parquet(f"{scratch.folder}/model/{size}")
    scratch.remove(*scratch.held)
    return f"{scratch.folder}/model"


class NgramModel:
    """The table of ``train`` as sorted arrays, one shard for each order."""

    def __init__(self, folder: str, order: int):
        system, path = fs.FileSystem.from_uri(folder)
        self.orders = []
        for size in range(1, order + 1):
            table = parquet.read_table(f"{path}/{size}", filesystem=system).combine_chunks()
            grams = table["gram"].combine_chunks().flatten().to_numpy().astype("uint64").reshape(-1, size)
            keys = self._keys([grams[:, at] for at in range(size)])
            by_key = np.argsort(keys)
            self.orders.append((keys[by_key], table["log_p"].to_numpy()[by_key].astype("float32"),
                                np.nan_to_num(table["log_rest"].to_numpy()[by_key].astype("float32"))))
        # An unknown word is one of about as many as the sample has words.
        self.log_unknown = -np.log10(max(2, len(self.orders[0][0])))
        self.unknown = self._keys([np.array([UNKNOWN], "uint64")])[0]

    @staticmethod
    def _keys(places: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(places[0]), "uint64")
        for words in places:
            key = mix(key + words + np.uint64(1))
        return key

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(len(wanted), "int64"), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def perplexities(self, texts: list[str]) -> np.ndarray:
        """Perplexity per word of each text; NaN for a text without words."""
        out = np.full(len(texts), np.nan)
        for first, last in slices(texts):
            words, starts = hash_words(texts[first:last])
            if not len(words):
                continue
            keys, log_p, log_rest = self.orders[0]
            at, found = self._find(keys, self._keys([words]))
            words = np.where(found, words, np.uint64(UNKNOWN))
            unknown, seen = self._find(keys, np.array([self.unknown]))
            floor = log_p[unknown[0]] if seen[0] else -1.0
            score = np.where(found, log_p[at] if len(keys) else 0, floor + self.log_unknown)
            rest = np.where(found, log_rest[at] if len(keys) else 0, 0)
            place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
            for size, (keys, log_p, log_rest) in enumerate(self.orders[1:], 2):
                if len(words) < size or not len(keys):
                    break
                inside = place[size - 1:] >= size - 1
                at, match = self._find(keys, self._keys([words[i:len(words) - size + 1 + i] for i in range(size)]))
                match &= inside
                longer = np.where(words[size - 1:] == UNKNOWN, log_p[at] + self.log_unknown, log_p[at])
                backed = score[size - 1:] + np.where(inside, rest[size - 2:-1], 0)
                score[size - 1:] = np.where(match, longer, backed)
                rest = np.append(np.zeros(size - 1, "float32"), np.where(match, log_rest[at], 0))
            sums = np.append(0, np.cumsum(score, dtype="float64"))
            with np.errstate(invalid="ignore", divide="ignore"):
                out[first:last] = 10 ** (-(sums[starts[1:]] - sums[starts[:-1]]) / np.diff(starts))
        return out


def with_perplexity(docs: DataFrame, model: str, keep: list[str], order: int = ORDER) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the perplexity of its column text."""
    schema = StructType([docs.schema[name] for name in keep] + [StructField("perplexity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None  # held for one task only, as the worker goes on to other work
        for batch in batches:
            loaded = loaded or NgramModel(model, order)
            for part in text_slices(batch, 4 << 20):
                texts = [text or "" for text in part["text"].to_pylist()]
                found = pa.array(loaded.perplexities(texts), pa.float64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays([part[name] for name in keep] + [found], [*keep, "perplexity"])
        loaded = batch = part = texts = found = None
        free_text_memory()

    return docs.mapInArrow(score, schema)


def _thresholds(known: DataFrame) -> DataFrame:
    """lang, own (the highest perplexity that is accepted) and every, from trusted documents' lang and perplexity.

    The quantile of a few documents is only their maximum, which many good ones
    exceed.  So it is estimated from mean and spread of log perplexity, both
    drawn towards those of other languages the fewer documents there are.
    """
    log_p, n, mean, spread = F.ln("perplexity"), F.col("n"), F.col("mean"), F.col("spread")
    groups = known.where("perplexity is not null").rollup("lang").agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_p).alias("mean"), F.var_pop(log_p).alias("spread"),
        F.percentile_approx(log_p, TRUSTED_SHARE, 10_000).alias("top"), F.grouping("lang").alias("every"))
    many = (n >= 1 / (1 - TRUSTED_SHARE)) & (spread > 0)  # enough to show how long the tail is
    shared = groups.where("every = 0").agg(
        F.avg(mean).alias("centre"), F.var_pop(mean).alias("between"),
        ((F.sum(n * spread) + USUAL_DOCS * USUAL_SPREAD ** 2) / (F.sum(n - 1) + USUAL_DOCS)).alias("within"),
        F.coalesce(F.sum(F.when(many, n * (F.col("top") - mean) / F.sqrt(spread))) / F.sum(F.when(many, n)), F.lit(TAIL)).alias("tail"))
    between, within = F.col("between"), F.col("within")
    unsure = F.when(F.col("every") == 1, 0.0).otherwise(between * within / (n * between + within))  # variance of the mean
    centre = mean + (F.col("centre") - mean) * F.when(F.col("every") == 1, 0.0).otherwise(within / (n * between + within))
    own = (n * spread + SPREAD_DOCS * within) / (n - 1 + SPREAD_DOCS)
    estimate = centre + F.col("tail") * F.sqrt(own + unsure)
    return groups.crossJoin(F.broadcast(shared)).select(
        "lang", F.exp((n * F.col("top") + QUANTILE_DOCS * estimate) / (n + QUANTILE_DOCS)).alias("own"), "every")


def fit(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[str, DataFrame, DataFrame]:
    """The model's folder; doc_id, lang and perplexity of all documents; and the thresholds.

    Thresholds have a row for each language (lang, own) and one for all together, where ``every`` is 1.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    trusted = trusted_ids(labels)
    share = min(0.5, train_docs / max(1, trusted.count()))  # the other half sets the thresholds
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = scratch.store(trusted.where(chance < share), "sample")  # stored, so Spark knows that it is small
    model = train(docs.select("doc_id", "text").join(sample, "doc_id"))
    scored = scratch.store(with_perplexity(docs.select("doc_id", "lang", "text"), model, ["doc_id", "lang"]), "scored")
    known = scored.join(trusted.where(chance >= share), "doc_id")
    return model, scored, scratch.store(_thresholds(known), "limits")


def _decide(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """``scored`` with the columns threshold and accepted."""
    by_lang = limits.where("every = 0 and lang is not null").select("lang", "own")
    general = (limits.where("every = 1").select("own").first() or [None])[0]
    threshold = F.coalesce("own", F.lit(general).cast("double"))
    accepted = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return scored.join(F.broadcast(by_lang), "lang", "left").select(
        *scored.columns, threshold.alias("threshold"), accepted.alias("accepted"))


def judge(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """doc_id, lang, perplexity, threshold and accepted of every row of ``docs``.

    Thresholds come from all trusted documents that the model hasn't learned
    from, by language; a language without any, or a null one, has the threshold
    of all languages together.  Without trusted documents everything with a word
    is accepted.  A null, empty or
    blank text has no perplexity and is rejected.  Rows are judged by their text
    and language alone, so repeated ones agree and null identifiers stay.
    """
    _, scored, limits = fit(docs, labels, train_docs)
    return _decide(scored, limits)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are accepted, with all their columns; see judge.

    Texts are scored again on their way out, so that no copy of them is stored.
    """
    model, _, limits = fit(docs, labels)
    whole = docs.select("lang", "text", F.struct("*").alias("whole_row"))
    return _decide(with_perplexity(whole, model, ["lang", "whole_row"]), limits).where("accepted").select("whole_row.*")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity, threshold and decision for all documents."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
