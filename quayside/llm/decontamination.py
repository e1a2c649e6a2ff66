"""Benchmark passages in training text, found with a positional inverted index.

The index holds where each term occurs in the corpus: one row per term, text
and position.  A passage is looked up by the two rarest terms of every window.  Their
postings are shifted by the term's place in the passage and intersected: only where
two terms agree on where the passage starts is it compared word by word.  Texts that have
all rare terms of a passage at about the right distances are near matches.

All steps are DataFrame operations.  The corpus is joined with the passages'
terms, which Spark broadcasts when their measured size allows it and shuffles
otherwise.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quayside.llm.scratch import Scratch

#: Consecutive words that count as copied; shorter passages count whole.
WINDOW_WORDS = 13
#: A text is contaminated if at least one in so many of its words is copied.
CONTAMINATED_PART = 20
#: How many words a passage's rare terms may be out of place in a near match.
SLACK = 3


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def passages(items: DataFrame) -> DataFrame:
    """item (a number), item_id and terms of every text with at least one word."""
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("terms"))
            .where(F.size("terms") > 0).distinct().withColumn("item", F.xxhash64("item_id", "terms")))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` (column term) occurs in all texts; 0 if never."""
    found = docs.select(F.explode_outer(words(F.col("text"))).alias("term")).join(terms, "term")
    return terms.join(found.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term", "left").select(
        "term", F.coalesce("n", F.lit(0)).alias("n"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: term, key (digest of the text) and position, for each occurrence of ``terms``."""
    placed = docs.select(text_key(F.col("text")).alias("key"), F.posexplode_outer(words(F.col("text"))).alias("position", "term"))
    return placed.join(terms, "term").select("term", "key", "position")


def rarest_terms(found: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """item, term and offset of the two rarest terms in every window of the passages, and whether the item has one word only."""
    placed = found.select("item", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term")).join(counts, "term")
    first = F.greatest(F.lit(0), F.col("offset") - window + 1)
    last = F.least("offset", F.greatest(F.lit(0), F.col("length") - window))
    return (placed.withColumn("start", F.explode(F.sequence(first, last)))
            .groupBy("item", "start", (F.col("length") == 1).alias("alone")).agg(F.array_sort(F.collect_list(F.struct("n", "term", "offset"))).alias("terms"))
            .select("item", "alone", F.explode(F.slice("terms", 1, 2)).alias("rare")).select("item", "rare.term", "rare.offset", "alone").distinct())


def starts(index: DataFrame, rare: DataFrame) -> DataFrame:
    """key, item and start: where two of an item's rare terms, moved to where the item would start, agree."""
    return (index.join(rare, "term").groupBy("key", "item", (F.col("position") - F.col("offset")).alias("start"))
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.max("alone").alias("alone"))
            .where("alone or low < high").select("key", "item", "start"))


def proximity_matches(index: DataFrame, rare: DataFrame, slack: int) -> DataFrame:
    """key and item of texts that have all rare terms of an item, each at most ``slack`` words out of place."""
    near = Window.partitionBy("key", "item").orderBy("start").rangeBetween(0, slack)
    needed = rare.groupBy("item").agg(F.count(F.lit(1)).alias("needed"))
    shifted = index.join(rare, "term").select("key", "item", "offset", (F.col("position") - F.col("offset")).alias("start")).distinct()
    return (shifted.withColumn("met", F.size(F.collect_set("offset").over(near))).join(needed, "item")
            .where(F.col("met") == F.col("needed")).select("key", "item").distinct())


def phrase_matches(docs: DataFrame, found: DataFrame, at: DataFrame, window: int) -> DataFrame:
    """key, n_words, n_hit and item_ids of texts in which windows of passages occur exactly.

    ``at`` says where passages may start (key, item, start).
    """
    tried = at.join(found, "item").groupBy("key").agg(F.collect_list(F.struct("item_id", "start", "terms")).alias("tried"))
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").join(tried, "key").groupBy("key").agg(
        F.first("text").alias("text"), F.first("tried").alias("tried"))

    def compare(text_words: Column) -> Column:
        """The number of words and, for every passage tried, its id and the positions it covers."""
        def covered(passage: Column) -> Column:
            size = F.least(F.lit(window), F.size(passage["terms"]))
            offsets = F.sequence(F.lit(0), F.size(passage["terms"]) - size)
            same = F.filter(offsets, lambda offset: (passage["start"] + offset >= 0) & (
                F.slice(text_words, F.greatest(passage["start"] + offset, F.lit(0)) + 1, size)
                == F.slice(passage["terms"], offset + 1, size)))
            return F.flatten(F.transform(same, lambda offset: F.sequence(
                passage["start"] + offset, passage["start"] + offset + size - 1)))
        return F.struct(F.size(text_words).cast("long").alias("n_words"), F.transform(F.col("tried"), lambda passage: F.struct(
            passage["item_id"].alias("item_id"), covered(passage).alias("hit"))).alias("hits"))

    # The words are bound to a lambda variable, so a text is split only once.
    compared = texts.select("key", F.transform(F.array(words(F.col("text"))), compare)[0].alias("compared"))
    hits = F.filter("compared.hits", lambda one: F.size(one["hit"]) > 0)
    return compared.select("key", "compared.n_words", hits.alias("hits")).where(F.size("hits") > 0).select(
        "key", "n_words", F.size(F.array_distinct(F.flatten("hits.hit"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("hits.item_id"))).alias("item_ids"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int | None = None) -> DataFrame:
    """The texts (by key) of ``docs`` that hold a window of a text in ``items``; see phrase_matches.

    With ``slack``, texts with near matches have a row, too, and n_near is the number of
    items that they match nearly or exactly as a whole.
    """
    scratch = Scratch(docs.sparkSession, "postings")
    docs = docs.select("text")
    found = scratch.store(passages(items), "passages")
    terms = scratch.store(found.select(F.explode("terms").alias("term")).distinct(), "terms")
    rare = scratch.store(rarest_terms(found, term_counts(docs, terms), window), "rare")
    index = scratch.store(postings(docs, rare.select("term").distinct()), "index")
    matches = scratch.store(phrase_matches(docs, found, starts(index, rare), window), "matches")
    if slack is not None:
        near = proximity_matches(index, rare, slack).groupBy("key").agg(F.count(F.lit(1)).alias("n_near"))
        matches = matches.join(scratch.store(near, "near"), "key", "full")
    scratch.remove("passages", "terms", "rare", "index")
    return matches


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256, contaminated and n_near of every row of ``docs``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    an item; an item with fewer words must occur whole.  items_sha256 covers the
    item_ids, sorted as strings and joined by commas.  A row is contaminated if
    at least one in CONTAMINATED_PART of its words is hit.  n_near counts the items
    whose rare terms all occur within SLACK words of their places, changed words
    in between aside; it has no say in what is contaminated.

    Null and empty texts have no words and are clean, as all texts are if there
    are no items.  The result depends on the text alone, so repeated rows agree
    and null identifiers are kept.  An item without identifier hits but isn't
    listed.  Other columns are ignored.
    """
    matches = find_passages(docs, items, window, SLACK).drop("n_words")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(matches, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (CONTAMINATED_PART * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all columns; see contamination."""
    found = find_passages(docs, items, window).where(CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words")).select("key")
    rows = docs.select(F.struct("*").alias("doc"), text_key(F.col("text")).alias("key"))
    return rows.join(found, "key", "left_anti").select("doc.*")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
