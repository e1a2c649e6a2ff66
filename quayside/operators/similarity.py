"""Item-item cosine similarity over customer baskets.

The dot product of two item vectors over customers is the Gram matrix
``W^T W`` of the customer-by-item weight matrix ``W``.  A self-join on the
customer would emit every pair of items inside every basket as a row and
send a hot customer's pairs through one task.  Instead:

1. each customer's basket is gathered into one row (its size is bounded by
   the number of distinct items, not by the data volume);
2. every partition of baskets adds up its part of the Gram matrix with NumPy,
   a bounded number of pairs at a time, and emits its non-zero upper triangle;
3. a shuffle on the item pair sums the partial products (partial aggregation
   again), and the squared norms (one aggregate per item) finish the cosine.

Each partition emits at most one row per co-occurring item pair, so the
shuffle is bounded by partitions times pairs, whatever a hot customer buys.

Items are replaced by dense integer ids first so that the per-partition work
is pure array arithmetic.  The id table has one row per distinct item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Item pairs laid out at once, and pairs kept before partial sums are passed on.
SLICE_PAIRS = 2_000_000


def item_table(weights: DataFrame, item: str = "item", weight: str = "weight") -> DataFrame:
    """One row per distinct item: ``(item, item_id, norm2)`` with a dense
    0-based id and the squared norm of its weight vector.  The table has the
    size of the item catalog, so numbering it in one ordered pass is cheap."""
    norms = weights.groupBy(item).agg(F.sum(F.col(weight).cast("double") ** 2).alias("norm2"))
    return norms.withColumn("item_id", (F.dense_rank().over(Window.orderBy(item)) - 1).cast("int"))


def _pair_slices(sizes, ids, ws, limit: int):
    """Every within-basket pair of one batch, about ``limit`` pairs at a time.

    ``sizes`` are the basket lengths and ``ids``/``ws`` their concatenated
    items and weights.  Element ``j`` of a basket pairs with every later
    element of the same basket; the pairs are laid out with one ``repeat``
    and a running offset, without a Python loop over baskets.
    """
    import numpy as np
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    later = np.repeat(sizes, sizes) - (np.arange(len(ids)) - starts) - 1
    before = np.cumsum(later) - later
    first = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(before, before[first] + limit)))
        own = later[first:last]
        left = np.repeat(np.arange(first, last), own)
        right = left + 1 + np.arange(len(left)) - np.repeat(before[first:last] - before[first], own)
        if len(left):
            yield np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right]), ws[left] * ws[right]
        first = last


def _partial_gram(n_items: int, limit: int = SLICE_PAIRS):
    import numpy as np
    import pandas as pd

    def summed(flat, values):
        keys, index = np.unique(flat, return_inverse=True)
        return keys, np.bincount(index, weights=values, minlength=len(keys))

    def rows(keys, sums):
        return pd.DataFrame({"a": (keys // n_items).astype(np.int32), "b": (keys % n_items).astype(np.int32), "dot": sums})

    def run(batches):
        keys, sums = np.zeros(0, np.int64), np.zeros(0)
        for pdf in batches:
            if pdf.empty:
                continue
            sizes = pdf["ids"].map(len).to_numpy().astype(np.int64)
            ids = np.concatenate(pdf["ids"].to_numpy()).astype(np.int64)
            ws = np.concatenate(pdf["ws"].to_numpy()).astype(np.float64)
            for lo, hi, product in _pair_slices(sizes, ids, ws, limit):
                new_keys, new_sums = summed(lo * n_items + hi, product)
                keys, sums = summed(np.append(keys, new_keys), np.append(sums, new_sums))
                if len(keys) > limit:  # the shuffle adds up what comes in several parts
                    yield rows(keys, sums)
                    keys, sums = keys[:0], sums[:0]
        if len(keys):
            yield rows(keys, sums)

    return run


def pair_dot_products(weights: DataFrame, items: DataFrame, basket: str = "customer_id",
                      item: str = "item", weight: str = "weight") -> DataFrame:
    """Dot products ``(a, b, dot)`` (dense ids, ``a < b``) of every item pair
    sharing a basket, given the :func:`item_table` of the same weights."""
    n_items = items.count()
    keyed = weights.join(items.select(item, "item_id"), item)
    baskets = (keyed.groupBy(basket)
                    .agg(F.collect_list(F.struct(F.col("item_id").alias("i"),
                                                 F.col(weight).cast("double").alias("w"))).alias("bk"))
                    .select(F.col("bk.i").alias("ids"), F.col("bk.w").alias("ws")))
    partial = baskets.mapInPandas(_partial_gram(max(n_items, 1)), "a int, b int, dot double")
    return partial.groupBy("a", "b").agg(F.sum("dot").alias("dot"))


def cosine_pairs(weights: DataFrame, basket: str = "customer_id", item: str = "item",
                 weight: str = "weight") -> DataFrame:
    """``(item, other_item, similarity)`` for every ordered pair of distinct
    items sharing a basket; absent pairs have similarity 0 and no row."""
    items = item_table(weights, item, weight)
    dots = pair_dot_products(weights, items, basket, item, weight)
    na = items.select(F.col("item_id").alias("a"), F.col(item).alias("item_a"), F.col("norm2").alias("na"))
    nb = items.select(F.col("item_id").alias("b"), F.col(item).alias("item_b"), F.col("norm2").alias("nb"))
    sims = (dots.join(na, "a").join(nb, "b")
                .select("item_a", "item_b", (F.col("dot") / F.sqrt(F.col("na") * F.col("nb"))).alias("s")))
    both = F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("other_item")),
                   F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("other_item")))
    return (sims.select(F.explode(both).alias("p"), "s")
                .select(F.col("p.item").alias("item"), F.col("p.other_item").alias("other_item"),
                        F.col("s").alias("similarity"))
                .where(F.col("similarity") > F.lit(0.0)))
