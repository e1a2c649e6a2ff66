"""Who the customers are and what they are worth.

* Customer master: one record per person or company.  The same person is often
  registered under several ids, which share a tax id, or an e-mail address and a name.
* Scores: how recently, how often and for how much each customer buys, from 1 to 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.functions.dates import as_date
from quayside.functions.text import blank_to_null
from quayside.operators.components import groups, linked_by_keys
from quayside.operators.ranks import value_ranks
from quayside.session import shared_root
from quayside.sinks import staged
from quayside.sources.tables import RetailTables

#: Folder of the published tables, below the shared root, and the tables' names.
CUSTOMER_TABLES = "customer-tables"
PERSONS, MEMBERS = "persons", "person_members"

SCORES = 5


def _tax_number() -> Column:
    return F.nullif(F.regexp_replace("tax_id", "[^0-9]", ""), F.lit(""))


def _email() -> Column:
    return F.lower(blank_to_null(F.col("email")))


def person_members(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_id)`` of every customer; a person's id is its lowest customer id.

    Equal digits of the tax id link two customers, as do equal e-mail address and name,
    ignoring case and outer white space.  Links chain to any length.
    """
    name = F.lower(blank_to_null(F.col("legal_name")))
    contact = F.when(_email().isNotNull() & name.isNotNull(), F.to_json(F.array(_email(), name)))
    keyed = customers.select("id", F.explode(F.array(_tax_number(), contact)).alias("key"))
    roots = groups(linked_by_keys(keyed)).withColumnRenamed("node", "customer_id")
    return customers.select(F.col("id").alias("customer_id")).join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id"))


def persons(customers: DataFrame, members: DataFrame) -> DataFrame:
    """One row per person, each field from the latest updated member that has it (ties: the lowest id)."""
    age = F.struct("updated_at", -F.col("customer_id"))  # a null time is the earliest

    def latest(value: Column, given: Column) -> Column:
        return F.max_by(value, F.when(given.isNotNull(), age))

    as_stored = lambda column: latest(F.col(column), blank_to_null(F.col(column))).alias(column)
    return customers.withColumnRenamed("id", "customer_id").join(members, "customer_id").groupBy("person_id").agg(
        F.count("*").alias("members"), F.min("created_at").alias("first_created"), latest(_tax_number(), _tax_number()).alias("tax_number"),
        as_stored("legal_name"), latest(_email(), _email()).alias("email"), as_stored("phone"))


def build_customer_master(spark: SparkSession, customers: DataFrame, target: str) -> DataFrame:
    """Write and publish the persons and their members together below ``target``; returns the persons."""
    run_id, run = staged.new_run(target)
    person_members(customers).write.parquet(staged.table_path(run, MEMBERS))
    persons(customers, spark.read.parquet(staged.table_path(run, MEMBERS))).write.parquet(staged.table_path(run, PERSONS))
    staged.publish(spark, target, run_id, run)
    return spark.read.parquet(staged.table_path(run, PERSONS))


def purchase_scores(orders: DataFrame) -> DataFrame:
    """Days since the last order, number of orders and money spent per customer, each with a score.

    A score tells which fifth of all customers do worse: 1 + floor(5 * worse / customers).
    Equal values get equal scores.  Only the lowest value of every score is looked up, so
    customers need no sorting.
    """
    money = "decimal(38,2)"
    found = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(as_date("placed_at")).alias("last"), F.count("*").alias("frequency"),
        F.coalesce(F.sum("total").cast(money), F.lit(0).cast(money)).alias("monetary"))
    worth = {"recency": F.unix_date("last"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    measures = found.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), value.cast(money).alias("value")) for name, value in worth.items()))))
    reached = lambda score: F.min(F.when(SCORES * F.col("below") >= score * F.col("size"), F.col("value")))
    lowest = value_ranks(measures, "measure", "value").groupBy("measure").agg(F.array(*(reached(s) for s in range(1, SCORES))).alias("lowest"))
    by_measure = lowest.agg(F.map_from_entries(F.collect_list(F.struct("measure", "lowest")))).scalar()  # three entries
    score = lambda name: (1 + F.size(F.filter(F.col("lowest")[name], lambda least: least <= worth[name]))).cast("int").alias(f"{name}_score")
    return found.withColumn("lowest", by_measure).select(
        "customer_id", F.date_diff(found.agg(F.max("last")).scalar(), "last").alias("recency_days"), "frequency", "monetary", *map(score, worth))


# -- entry points ------------------------------------------------------------

def customer_master_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_customer_master(spark, RetailTables(spark, folder).customers, f"{shared_root(spark)}/{CUSTOMER_TABLES}")


def customer_rfm_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_scores(RetailTables(spark, folder).orders)
