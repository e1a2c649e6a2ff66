"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The corpus is kept as blocks: the texts of a few thousand documents as indexes
into a dictionary of the block's own words.  To count words, blocks send their
dictionaries to tasks that each own a share of all words, and get the counts
back; so a word travels once a block, however often it occurs.

The most frequent words are classes of their own, all others share one.  From
the classes of the words before, the neural model gives every class a
probability: a batch of contexts is multiplied with all class vectors and
normalised.  Within the shared class a word has its share of the counts.

The model learns from every word of the training documents.  In each round
every task improves a copy on its own blocks, and the copies are averaged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm.language_mix import held_out
from quayside.llm.word_hashes import hash_words, slices
from quayside.session import fresh_folder

CLASSES = 384
CONTEXT = 5
WIDTH = 16
ROUNDS, NOISE, BATCH = 2, 32, 1024
BLOCK_CHARS = 8 << 20
#: Texts are learned from and scored together until they have so many words; a longer text comes alone.
SLICE_WORDS = 1 << 19
#: The token that ends every text.
END = np.uint64(1)


def write_blocks(docs: DataFrame, target: str) -> None:
    """Store rows (doc_id, text, learn) as blocks; ``learn`` marks training documents."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in slices(texts, BLOCK_CHARS):
                parts, sizes = [], []
                for a, b in slices(texts[first:last]):
                    words, starts = hash_words(texts[first + a:first + b])
                    parts.append(np.insert(words, starts[1:], END))
                    sizes.append(np.diff(starts) + 1)
                words, sizes = np.concatenate(parts), np.concatenate(sizes)
                learn = np.repeat(batch["learn"].to_numpy(bool)[first:last], sizes)
                known, index, times = np.unique(words, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")  # small indexes for frequent words compress well
                rank = np.empty(len(order), "uint32")
                rank[order] = np.arange(len(order))
                index = rank[index]
                yield pd.DataFrame({
                    "block": [uuid.uuid4().hex], "ids": [batch["doc_id"].iloc[first:last].tolist()],
                    "learn": [batch["learn"].iloc[first:last].tolist()], "sizes": [sizes], "tokens": [index.tobytes()],
                    "words": [known[order].tobytes()],
                    "seen": [np.bincount(index[learn], minlength=len(order)).astype("uint32").tobytes()]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInPandas(encode, f"block string, ids array<{id_type}>, learn array<boolean>, sizes array<long>, tokens binary, "
                             "words binary, seen binary").write.option("compression", "zstd").parquet(target)


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """Counts over all blocks: for each block and part its words' counts, for each part its totals.

    Rows with a block have ``place`` (indexes in the block's dictionary) and
    ``counts``; rows without have n, types and the part's ``top`` words.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, words, seen in zip(batch["block"], batch["words"], batch["seen"]):
                words, seen = np.frombuffer(words, "uint64"), np.frombuffer(seen, "uint32")
                to = (words % np.uint64(parts)).astype("int64")
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(1, parts))
                split = [np.split(values[order], cuts) for values in (words, seen, np.arange(len(words), dtype="uint32"))]
                yield pd.DataFrame([(part, block, *(values.tobytes() for values in row))
                                    for part, row in enumerate(zip(*split)) if len(row[0])],
                                   columns=["part", "block", "words", "seen", "place"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words, seen = np.frombuffer(b"".join(rows["words"]), "uint64"), np.frombuffer(b"".join(rows["seen"]), "uint32")
        known, index = np.unique(words, return_inverse=True)
        totals = np.bincount(index, weights=seen).astype("int64")
        top = np.argsort(-totals, kind="stable")[:CLASSES]
        ends = np.cumsum([len(part) // 8 for part in rows["words"]])
        answers = pd.DataFrame({"block": rows["block"], "place": rows["place"],
                                "counts": [part.tobytes() for part in np.split(totals[index], ends[:-1])]})
        own = pd.DataFrame({"n": [int(totals.sum())], "types": [int((totals > 0).sum())],
                            "top": [[{"word": int(w), "n": int(n)} for w, n in zip(known[top].astype("int64"), totals[top]) if n]]})
        both = pd.concat([answers, own], ignore_index=True)
        return both.astype({"n": "Int64", "types": "Int64"}).astype(object).where(both.notna(), None)[
            ["block", "place", "counts", "n", "types", "top"]]

    return (blocks.select("block", "words", "seen").mapInPandas(send, "part long, block string, words binary, seen binary, place binary")
            .groupBy("part").applyInPandas(
                count, "block string, place binary, counts binary, n long, types long, top array<struct<word long, n long>>"))


def sum_rows(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each key below ``size`` the sum of its rows; a row has one key or several in turn."""
    keys = keys.astype("uint16")  # short integers sort ten times as fast
    order = np.argsort(keys, kind="stable")
    found = keys[order]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    sums = np.zeros((size, rows.shape[1]), "float32")
    sums[found[starts]] = np.add.reduceat(rows.take(order // (len(keys) // len(rows)), 0), starts)
    return sums


class LogBilinear:
    """Class vectors, context vectors with a weight for each place, and a bias."""

    def __init__(self, frequency: np.ndarray):
        draw = np.random.default_rng(7)
        size = len(frequency)
        self.noise = np.maximum(frequency, 1e-9) / np.maximum(frequency, 1e-9).sum()
        self.values = [draw.normal(0, 0.1, (size, WIDTH)).astype("float32"), draw.normal(0, 0.1, (size, WIDTH)).astype("float32"),
                       np.full((CONTEXT, WIDTH), 1 / CONTEXT, "float32"), np.log(self.noise).astype("float32")]
        self.squares = [np.full_like(values, 1e-3) for values in self.values]

    def predict(self, context: np.ndarray) -> np.ndarray:
        """The vector expected after each context (a row of classes, the nearest first)."""
        _, inputs, weights, _ = self.values
        return sum((inputs * weight).take(classes, 0) for weight, classes in zip(weights, context.T))

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """log10 probability of each target class, normalised over all classes."""
        out = np.empty(len(target), "float32")
        outputs, _, _, bias = self.values
        ones = np.ones(len(bias), "float32")
        for first in range(0, len(target), BATCH):
            part = slice(first, first + BATCH)
            scores = self.predict(context[part]) @ outputs.T
            scores += bias
            own = scores[np.arange(len(scores)), target[part]]
            out[part] = own - np.log(np.exp(scores, out=scores) @ ones)
        return out / np.float32(np.log(10))

    def learn(self, context: np.ndarray, target: np.ndarray, seed: int | list[int], rate: float = 0.1) -> None:
        """One pass of noise-contrastive estimation: tell true words from ones drawn by frequency."""
        draw = np.random.default_rng(seed)
        outputs, inputs, weights, bias = self.values
        size = len(bias)
        log_noise = np.log(NOISE * self.noise).astype("float32")
        order = draw.permutation(len(target))
        drawn = draw.choice(size, (len(order) // BATCH + 1, NOISE), p=self.noise)
        for first, noise in zip(range(0, len(order), BATCH), drawn):
            at = order[first:first + BATCH]
            words, true = context[at], target[at]
            expected, own, other = self.predict(words), outputs[true], outputs[noise]
            miss = 1 / (1 + np.exp(np.einsum("nw,nw->n", expected, own) + bias[true] - log_noise[true]))
            taken = -1 / (1 + np.exp(-(expected @ other.T + bias[noise] - log_noise[noise])))
            own *= miss[:, None]
            own += taken @ other  # now the slope of each expected vector
            by_place = sum_rows((words + np.arange(CONTEXT) * size).ravel(), own, CONTEXT * size).reshape(CONTEXT, size, WIDTH)
            steps = [sum_rows(true, miss[:, None] * expected, size), np.einsum("pkw,pw->kw", by_place, weights),
                     np.einsum("pkw,kw->pw", by_place, inputs), np.bincount(true, miss, size).astype("float32")]
            np.add.at(steps[0], noise, taken.T @ expected)
            np.add.at(steps[3], noise, taken.sum(0))
            for values, step, total in zip(self.values, steps, self.squares):
                step /= len(at) ** 0.5
                total += step * step
                values += rate * step / np.sqrt(total)


def contexts(classes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The classes before every word; before a text's start there are only ends."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place >= back, np.roll(classes, back), end) for back in range(1, CONTEXT + 1)], 1)


def word_slices(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Ranges of texts that together have about ``SLICE_WORDS`` words, and the ranges of their words."""
    ends = np.cumsum(sizes)
    first = start = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, start + SLICE_WORDS, "right")))
        yield slice(first, last), slice(start, int(ends[last - 1]))
        first, start = last, int(ends[last - 1])


def train(blocks: DataFrame, top: np.ndarray, frequency: np.ndarray) -> LogBilinear:
    """Train on all training documents; each round averages the models that tasks have improved, by their words."""
    model = LogBilinear(frequency)
    end = int(to_classes(np.array([END]), top)[0])
    for turn in range(ROUNDS):
        def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, learned = LogBilinear(frequency), 0
            own.values = [values.copy() for values in model.values]
            for batch in batches:
                for row in batch.itertuples():
                    learn, sizes = np.array(row.learn, bool), np.asarray(row.sizes)
                    tokens = np.frombuffer(row.tokens, "uint32")[np.repeat(learn, sizes)]
                    classes, sizes = to_classes(np.frombuffer(row.words, "uint64"), top)[tokens], sizes[learn]
                    for texts, words in word_slices(sizes):
                        part = classes[words]  # its sum in the seed gives each part other noise
                        own.learn(contexts(part, sizes[texts], end), part, [turn, int(part.sum())], 0.1 / (turn + 1))
                    learned += len(classes)
            if learned:
                values = np.concatenate([values.ravel() for values in own.values]).astype("float64")
                yield pd.DataFrame({"place": np.arange(len(values)), "value": values * learned, "words": learned})

        mean = (blocks.select("sizes", "learn", "words", "tokens").mapInPandas(improve, "place int, value double, words long")
                .groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toPandas())
        if len(mean):
            cuts = np.cumsum([values.size for values in model.values])[:-1]
            found = np.split(mean.sort_values("place")["value"].to_numpy("float32"), cuts)
            model.values = [new.reshape(old.shape) for new, old in zip(found, model.values)]
    return model


def to_classes(words: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Class 0 for most words, and 1 and up for those in ``top`` (in ascending order)."""
    if not len(top):
        return np.zeros(len(words), "int64")
    at = np.minimum(np.searchsorted(top, words), len(top) - 1)
    return np.where(top[at] == words, at + 1, 0)


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    ``docs`` has doc_id, text and learn; documents with ``learn`` false are held
    out, all others teach both the counts and the model.  Scores are log10
    probabilities of the whole text: base_score by counts alone (one added to
    each), score by the model.  A null or empty text is its end alone.  Repeated
    rows and null identifiers stay, and each counts.
    Without training documents both scores only know unseen words.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "neural-lm")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    write_blocks(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "learn"), f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    count_words(blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, types = (int(x or 0) for x in counts.agg(F.sum("n"), F.sum("types")).first())
    frequent = counts.select(F.inline("top")).orderBy(F.desc("n"), "word").limit(CLASSES - 1).collect()
    by_word = sorted((int(np.int64(row["word"]).astype("uint64")), row["n"]) for row in frequent)
    top, top_counts = np.array([w for w, _ in by_word], "uint64"), np.array([n for _, n in by_word], "float64")
    rest = total - top_counts.sum()
    model = train(blocks, top, np.append(rest + 1, top_counts))
    end = int(to_classes(np.array([END]), top)[0])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, tokens = np.frombuffer(row.words, "uint64"), np.frombuffer(row.tokens, "uint32")
                seen = np.zeros(len(words), "int64")
                for answer in row.answers:
                    seen[np.frombuffer(answer["place"], "uint32")] = np.frombuffer(answer["counts"], "int64")
                classes = to_classes(words, top)
                inside = np.where(classes == 0, np.log10((seen + 1) / (rest + types - len(top) + 1)), 0)
                base = np.log10((seen + 1) / (total + types + 1))
                sizes = np.asarray(row.sizes)
                starts = np.cumsum(sizes) - sizes
                sums = {"n_known": np.add.reduceat((seen > 0)[tokens].astype("int64"), starts),
                        "base_score": np.add.reduceat(base[tokens], starts)}
                own = np.empty(len(sizes))
                for texts, part in word_slices(sizes):
                    kinds = classes[tokens[part]]
                    logs = model.log_probabilities(contexts(kinds, sizes[texts], end), kinds) + inside[tokens[part]]
                    own[texts] = np.add.reduceat(logs, starts[texts] - part.start)
                yield pd.DataFrame({"doc_id": pd.Series(list(row.ids), dtype=object), "held_out": ~np.array(row.learn, bool),
                                    "n_tokens": sizes, "train_tokens": total, "score": own, **sums})[columns]

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    answers = counts.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("place", "counts")).alias("answers"))
    return blocks.select("block", "ids", "learn", "sizes", "tokens", "words").join(answers, "block").mapInPandas(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents after learning from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (~held_out(7, 2)).alias("learn")))
