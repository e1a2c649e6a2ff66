"""The best new items for every basket, from item-to-item similarities.

A basket's score for an item is the sum, over the items in the basket, of weight
times similarity.  A table of baskets by items is never built: every batch of
baskets is multiplied with the stored similarities, and only the ``k`` best new
items of each basket leave the task.

The similarities grow with the catalog, not with the baskets.  They are sent to
the tasks in parts of bounded size, each with all similarities of some candidate
items, so a larger catalog takes more passes over the baskets, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Similarities sent to the tasks at once, about (12 bytes each).
PART_PAIRS = 4_000_000
#: Products of weight and similarity laid out at once in a task.
SLICE_PRODUCTS = 2_000_000
DECIMALS = 6


class SimilarityPart:
    """Similarities with the candidate items ``first`` to ``first + width - 1``, in rows by basket item."""

    def __init__(self, pairs: pd.DataFrame, n_items: int, first: int, width: int):
        pairs = pairs.sort_values("item_id", kind="stable")
        self.first, self.width = first, width
        self.starts = np.searchsorted(pairs["item_id"].to_numpy(), np.arange(n_items + 1))
        self.others = (pairs["other_id"].to_numpy() - first).astype("int32")
        self.values = pairs["similarity"].to_numpy("float64")

    def best(self, sizes: np.ndarray, items: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Basket number, item and rounded score of the best ``k`` new items that score above 0.

        ``sizes`` are the lengths of the baskets, whose items and weights follow each other.
        """
        scores = np.zeros(len(sizes) * self.width)
        row = np.repeat(np.arange(len(sizes)) * self.width, sizes)
        counts = self.starts[items + 1] - self.starts[items]
        before = np.cumsum(counts) - counts
        at = 0
        while at < len(items):
            end = max(at + 1, int(np.searchsorted(before, before[at] + SLICE_PRODUCTS)))
            own = counts[at:end]
            place = np.arange(own.sum()) + np.repeat(self.starts[items[at:end]] - (before[at:end] - before[at]), own)
            np.add.at(scores, np.repeat(row[at:end], own) + self.others[place], np.repeat(weights[at:end], own) * self.values[place])
            at = end
        inside = (items >= self.first) & (items < self.first + self.width)
        scores[row[inside] + items[inside] - self.first] = 0  # is in the basket already
        units = np.floor(scores.reshape(len(sizes), self.width) * 10.0 ** DECIMALS + 0.5).astype("int64")
        # One number orders by score, then by item; scores stay below 2^63 / width / 10^6.
        order = units * self.width + np.arange(self.width)[::-1]
        k = min(k, self.width)
        top = np.argpartition(order, self.width - k, axis=1)[:, self.width - k:]
        basket = np.repeat(np.arange(len(sizes)), k)
        score = np.take_along_axis(units, top, axis=1).ravel()
        keep = score > 0
        return basket[keep], top.ravel()[keep] + self.first, score[keep] / 10.0 ** DECIMALS


def _scored(baskets: DataFrame, basket: str, part: SimilarityPart, k: int) -> DataFrame:
    kind = baskets.schema[basket].dataType.simpleString()
    sent = baskets.sparkSession.sparkContext.broadcast(part)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        similar = sent.value
        step = max(1, SLICE_PRODUCTS // similar.width)
        for batch in batches:
            for first in range(0, len(batch), step):
                rows = batch.iloc[first:first + step]
                sizes = rows["ids"].map(len).to_numpy("int64")
                which, item, value = similar.best(sizes, np.concatenate(rows["ids"].to_numpy()).astype("int64"),
                                                  np.concatenate(rows["ws"].to_numpy()).astype("float64"), k)
                yield pd.DataFrame({basket: rows[basket].to_numpy()[which], "item_id": item, "score": value})

    return baskets.mapInPandas(score, f"{basket} {kind}, item_id int, score double")


def best_new_items(baskets: DataFrame, similarities: DataFrame, n_items: int, basket: str = "customer_id", k: int = 5) -> DataFrame:
    """``(basket, rank, item_id, score)``: the ``k`` best items that each basket lacks.

    ``baskets`` has a basket's item ids (``ids``) and weights (``ws``) in one row,
    ``similarities`` (item_id, other_id, similarity) both directions of each pair, with
    ids from 0 to ``n_items`` - 1.  Scores are rounded half up to six decimals; only
    those above 0 are listed, equal ones by ascending item id.  Both tables are read
    once for each part of the similarities, so they should be stored.
    """
    parts = max(1, -(-similarities.count() // PART_PAIRS))
    width = max(1, -(-n_items // parts))
    scored = None
    for first in range(0, max(n_items, 1), width):
        pairs = similarities.where(F.col("other_id").between(first, first + width - 1)).toPandas()
        part = _scored(baskets, basket, SimilarityPart(pairs, n_items, first, min(width, max(n_items - first, 1))), k)
        scored = part if scored is None else scored.unionByName(part)
    best = Window.partitionBy(basket).orderBy(F.desc("score"), F.asc("item_id"))
    return (scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select(basket, "rank", "item_id", "score"))
