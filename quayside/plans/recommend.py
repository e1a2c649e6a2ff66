"""Item-to-item product recommendations.

Customers' purchases form a customer-by-product-name matrix whose cell is the
number of distinct products of that name the customer bought (names are
compared exactly; junk names such as ``asdf`` are excluded).  Names are
compared by the cosine of their customer vectors, and the most similar names
to a target are recommended; names that share no customer with the target
score zero and may still fill the list, ties going to the lower name.

Each customer also gets a list of their own: the names most similar to everything
they bought.  A backtest compares such lists, made from orders before a test
period, with what the customers bought in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.dates import as_date
from quayside.operators.basket_scores import best_new_items
from quayside.operators.sales import sales_lines_of, without_names
from quayside.operators.similarity import cosine_pairs, item_table, pair_dot_products
from quayside.sources.tables import RetailTables

EXCLUDED = ("asdf",)
TARGET = "Lanterna de Popa 360"
TOP_K = 5
TEST_START, TEST_END = "2026-01-01", "2026-03-31"


def interactions(lines: DataFrame, excluded=EXCLUDED) -> DataFrame:
    """Distinct ``(customer_id, product_id, product_name)`` bought, junk and
    null names removed; a null customer is kept as its own value."""
    return (without_names(lines, "product_name", excluded)
            .select("customer_id", "product_id", "product_name").distinct())


def interaction_weights(inter: DataFrame) -> DataFrame:
    """Long-form crosstab ``(customer_id, product_name, weight)`` without zero
    cells or the null customer; a weight counts distinct products of a name."""
    return (inter.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "product_name")
                 .agg(F.count("*").cast("bigint").alias("weight")))


def item_similarity(weights: DataFrame) -> DataFrame:
    """Cosine similarity of every ordered pair of names sharing a customer."""
    w = weights.withColumnRenamed("product_name", "item")
    return cosine_pairs(w, "customer_id", "item", "weight")


def _rank(df: DataFrame, key: str | None, k: int) -> DataFrame:
    order = [F.col("similarity").desc(), F.col("product_name").asc()]
    w = Window.partitionBy(key).orderBy(*order) if key else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))


def recommend(weights: DataFrame, target: str = TARGET, k: int = TOP_K) -> DataFrame:
    """The ``k`` names most similar to ``target``: ``(rank, product_name, similarity)``.

    Only the target's column of the similarity matrix is computed, in one
    pass over the weights: a window over each customer's basket (at most one
    row per name) attaches the customer's weight for the target, and one
    aggregate per name yields both its squared norm and its dot product with
    the target.  Similarities are rounded half away from zero to six places
    before ranking; an unknown target gives no rows.
    """
    basket = Window.partitionBy("customer_id")
    is_target = F.col("product_name") == F.lit(target)
    with_target = weights.withColumn("wt", F.max(F.when(is_target, F.col("weight"))).over(basket))
    per_name = (with_target.groupBy("product_name")
                           .agg(F.sum(F.col("weight").cast("double") ** 2).alias("norm2"),
                                F.sum(F.col("weight") * F.coalesce(F.col("wt"), F.lit(0))).cast("double")
                                 .alias("dot")))
    names = Window.partitionBy()
    scored = (per_name.withColumn("tn", F.max(F.when(is_target, F.col("norm2"))).over(names))
                      .where(F.col("tn").isNotNull() & ~is_target)
                      .select("product_name",
                              F.round(F.col("dot") / F.sqrt(F.col("tn") * F.col("norm2")), 6).alias("similarity")))
    top = scored.orderBy(F.col("similarity").desc(), F.col("product_name").asc()).limit(k)
    return _rank(top, None, k).select("rank", "product_name", "similarity")


def recommend_all(weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` similar names for every name: ``(target, rank, product_name, similarity)``.

    Positive similarities come from :func:`item_similarity`.  Names that share
    no customer with a target score zero and fill its list in name order;
    they are drawn from the ``2k`` smallest names, which always leaves enough
    after removing the target and its fewer than ``k`` partners, so no
    name-by-name grid is built.  A name in both sets keeps its positive score.
    """
    sims = (item_similarity(weights)
            .select(F.col("item").alias("target"), F.col("other_item").alias("product_name"),
                    F.round("similarity", 6).alias("similarity")))
    top = _rank(sims, "target", k).drop("rank")
    names = weights.select(F.col("product_name").alias("target")).distinct()
    smallest = (names.orderBy("target").limit(2 * k)
                     .agg(F.array_sort(F.collect_list("target"))).scalar())
    zeros = (names.withColumn("pool", smallest)
                  .select("target", F.explode(F.filter("pool", lambda x: x != F.col("target"))).alias("product_name"))
                  .withColumn("similarity", F.lit(0.0)))
    both = (top.unionByName(zeros)
               .groupBy("target", "product_name").agg(F.max("similarity").alias("similarity")))
    return _rank(both, "target", k).select("target", "rank", "product_name", "similarity")


def recommend_to_customers(weights: DataFrame, k: int = TOP_K, customers: DataFrame | None = None) -> DataFrame:
    """The ``k`` names each customer lacks that are most similar to what they bought:
    ``(customer_id, rank, product_name, score)``.

    A name's score is the sum of weight times similarity over the customer's names,
    rounded half away from zero to six places; only scores above 0 are listed, ties
    go to the lower name.  With ``customers`` (customer_id), only these get a list;
    similarities always come from all weights, which should be stored.
    """
    items = item_table(weights, "product_name", "weight").checkpoint()
    a, b = (items.select(F.col("item_id").alias(side), F.col("norm2").alias(f"norm_{side}")) for side in "ab")
    similar = (pair_dot_products(weights, items, item="product_name").join(a, "a").join(b, "b")
               .select("a", "b", (F.col("dot") / F.sqrt(F.col("norm_a") * F.col("norm_b"))).alias("similarity")))
    similar = similar.union(similar.select("b", "a", "similarity")).toDF("item_id", "other_id", "similarity").checkpoint()
    wanted = weights if customers is None else weights.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    baskets = (wanted.join(items.select("product_name", "item_id"), "product_name").groupBy("customer_id")
               .agg(F.collect_list(F.struct("item_id", F.col("weight").cast("double").alias("weight"))).alias("bought"))
               .select("customer_id", F.col("bought.item_id").alias("ids"), F.col("bought.weight").alias("ws")).checkpoint())
    best = best_new_items(baskets, similar, items.count(), "customer_id", k)
    return best.join(items.select("item_id", "product_name"), "item_id").select("customer_id", "rank", "product_name", "score")


def best_sellers(weights: DataFrame, customers: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` names with most customers that each of ``customers`` lacks: ``(customer_id, product_name)``.

    Ties go to the lower name.  A customer with n names finds k others among the first
    n + k, so only places in the ranking are compared.
    """
    order = Window.orderBy(F.desc("buyers"), F.asc("product_name"))  # one row per name of the catalog
    places = weights.groupBy("product_name").agg(F.count("*").alias("buyers")).select(
        "product_name", F.row_number().over(order).alias("place"))
    held = (weights.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").join(places, "product_name")
            .groupBy("customer_id").agg(F.collect_list("place").alias("held")))
    first = F.slice(F.array_except(F.sequence(F.lit(1), F.size("held") + k), F.col("held")), 1, k)
    return held.select("customer_id", F.explode(first).alias("place")).join(places, "place").select("customer_id", "product_name")


def backtest(lines: DataFrame, start: str = TEST_START, end: str = TEST_END, k: int = TOP_K, excluded=EXCLUDED) -> DataFrame:
    """How well lists made before ``start`` foretell first purchases from ``start`` to ``end``.

    One row for each method, ``similar`` (recommend_to_customers) and ``popular``
    (best_sellers): evaluated customers, their purchases, recommended names and how
    many of these were bought, with precision and recall (null if nothing divides).
    A customer counts if they bought something before the period and a new name in it.
    """
    day = as_date("placed_at")
    bought = (without_names(lines, "product_name", excluded).where(F.col("customer_id").isNotNull() & (day <= F.lit(end).cast("date")))
              .select("customer_id", "product_id", "product_name", (day >= F.lit(start).cast("date")).alias("tested")).distinct().checkpoint())
    weights = interaction_weights(bought.where(~F.col("tested"))).checkpoint()
    purchases = (bought.where("tested").select("customer_id", "product_name").distinct()
                 .join(weights, ["customer_id", "product_name"], "left_anti")
                 .join(weights.select("customer_id").distinct(), "customer_id", "left_semi").checkpoint())
    lists = recommend_to_customers(weights, k, purchases).select(F.lit("similar").alias("method"), "customer_id", "product_name").union(
        best_sellers(weights, purchases, k).select(F.lit("popular"), "customer_id", "product_name"))
    hits = lists.join(purchases.withColumn("hit", F.lit(1)), ["customer_id", "product_name"], "left").groupBy("method").agg(
        F.count("*").alias("recommended"), F.count("hit").alias("hits"))
    totals = purchases.agg(F.count_distinct("customer_id").alias("customers"), F.count("*").alias("purchases"))
    methods = totals.withColumn("method", F.explode(F.array(F.lit("similar"), F.lit("popular"))))
    recommended, hit = (F.coalesce(name, F.lit(0).cast("bigint")) for name in ("recommended", "hits"))
    return methods.join(hits, "method", "left").select(
        "method", "customers", "purchases", recommended.alias("recommended"), hit.alias("hits"),
        F.try_divide(hit.cast("double"), recommended.cast("double")).alias("precision"),
        F.try_divide(hit.cast("double"), F.col("purchases").cast("double")).alias("recall"))


# -- entry points ------------------------------------------------------------

def _weights(spark, folder):
    return interaction_weights(interactions(sales_lines_of(RetailTables(spark, folder))))


def _weights_checkpointed(spark, folder):
    """Weights written once to the checkpoint folder: the all-pairs reports
    read them in several branches and size the item index from them."""
    return _weights(spark, folder).checkpoint()


def distinct_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return interactions(sales_lines_of(RetailTables(spark, folder)))


def interaction_crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    return _weights(spark, folder)


def item_cosine_similarity_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_similarity(_weights_checkpointed(spark, folder))


def recommend_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend(_weights(spark, folder), TARGET, TOP_K)


def recommend_all_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_all(_weights_checkpointed(spark, folder), TOP_K)


def filter_excluded_names_job(spark: SparkSession, folder: str) -> DataFrame:
    products = RetailTables(spark, folder).products
    return without_names(products, "name", EXCLUDED).select("id", "name")


def customer_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_to_customers(_weights_checkpointed(spark, folder), TOP_K)


def recommendation_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return backtest(sales_lines_of(RetailTables(spark, folder)))
