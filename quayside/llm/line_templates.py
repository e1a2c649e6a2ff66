"""Removal of boilerplate lines by a log-template tree.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words, where a word with a digit counts as a variable field.
Within a leaf, a word that few of the lines have in its place is variable too.
What remains is the line's template.  "Page 3 of 17, printed by Ana" and "Page 5
of 9, printed by Eva" share one.  How few is tried at several shares, since a
leaf may hold one template or many.

A template that recurs across documents is dropped everywhere but in its first
document.  So is a passage of several lines that an earlier document also has,
however short its lines are.  All steps are DataFrame operations, and equal
lines are counted before they meet in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quayside.llm.scratch import Scratch

#: Leading words that choose the leaf.
DEPTH = 3
#: A template recurs if its repeats hold so many constant words together, so a
#: passage of this length counts at once and a short phrase only after many documents.
REPEATED_WORDS = 30
#: Share of a template's words that must be constant: the first up to ten documents, then
#: less with each tenfold number of documents, down to the last.
CONSTANT_SHARE, LESS_SHARE, LEAST_SHARE = 0.7, 0.2, 0.4
#: A template below the first share must have so many constant words, one of them after a
#: field, and each in half of the leaf's lines.  Sentences that only begin alike don't.
LEAST_CONSTANTS = 3
#: A word is constant if at least two lines of its leaf, and this share of them, have it
#: in its place.  Each share gives a line another template, and any of them may recur.
WORD_SHARES = (0.0, 0.02, 0.1, 0.5)
VARIABLE = "<*>"
#: From each line on, the fewest whole lines that hold REPEATED_WORDS words; empty if one does.
PASSAGE = (rf"(?dm)^(?: *+(?:[^ \n]++ ++){{{REPEATED_WORDS - 1}}}+[^ \n][^\n]*+"
           rf"|(?=([ \n]*+(?:[^ \n]++[ \n]++){{{REPEATED_WORDS - 1}}}+[^ \n][^\n]*+))[^\n]*+)")


def _lines(text: Column) -> Column:
    return F.array_distinct(F.split(F.coalesce(text, F.lit("")), "\n"))


def _leaf(line: Column) -> Column:
    """Number of words and leading words of a line."""
    leading = F.regexp_replace(F.substring_index(line, " ", DEPTH), r"[^ ]*[0-9][^ ]*", VARIABLE)
    return F.xxhash64(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))), leading)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def line_templates(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Lines of recurring templates: line (its hash), template, docs and first.

    ``docs`` is the number of documents with the template, ``first`` the key of
    the one that keeps it.  The result reads the table ``lines`` of ``scratch``.
    """
    line = F.col("line")
    # The key is computed first, once a text and not once a line.
    lines = docs.select("doc_id", "text", _key().alias("key")).select("doc_id", "key", F.explode_outer(_lines(F.col("text"))).alias("line")).where(
        F.length(F.trim(line)) > 0).withColumn("leaf", _leaf(line))
    shared = lines.groupBy("leaf").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("leaf")
    met = (lines.join(shared, "leaf").groupBy("leaf", "line")
           .agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "key")).alias("first")))
    met = scratch.store(met, "lines").withColumn("id", F.xxhash64("line"))

    # Only where a leaf holds different lines can there be variable fields.
    mixed = met.groupBy("leaf").agg(F.count(F.lit(1)).alias("variants"))
    met = met.join(mixed, "leaf")
    placed = met.where("variants > 1").select("leaf", "id", "variants", F.posexplode(F.split("line", " ")).alias("place", "word"))
    constant = placed.groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    fixed = placed.join(constant, ["leaf", "place", "word"]).where(~F.col("word").rlike("[0-9]")).groupBy("id").agg(F.array(*(
        F.struct(F.lit(share).alias("share"), F.count_if(often).alias("constants"), F.max(F.when(often, F.col("place"))).alias("last"),
                 F.sum(F.when(often, F.xxhash64("place", "word") % (1 << 40))).alias("pattern"))
        for share in WORD_SHARES for often in [F.col("n") >= share * F.col("variants")])).alias("forms")).select("id", F.inline("forms"))
    n_words = F.size(F.split("line", " "))
    alone = met.select("id", "leaf", "docs", "first", n_words.alias("words"), n_words.alias("constants"), F.col("id").alias("template"),
                       F.lit(False).alias("fields"))
    general = met.where("variants > 1").join(fixed, "id").select(
        "id", "leaf", "docs", "first", n_words.alias("words"), "constants", F.xxhash64("leaf", "share", "pattern").alias("template"),
        ((F.col("share") >= 0.5) & (F.col("constants") >= LEAST_CONSTANTS) & (F.col("last") >= F.col("constants"))).alias("fields"))
    # A line may recur as it is, or as one form of a more general template.
    least = F.when(F.col("fields"), LEAST_SHARE).otherwise(CONSTANT_SHARE)
    both = alone.union(general).where(F.col("constants") >= least * F.col("words"))
    enough = F.greatest(F.lit(LEAST_SHARE), F.least(F.lit(CONSTANT_SHARE), CONSTANT_SHARE - LESS_SHARE * F.log10(F.col("docs") / 10)))
    recurring = both.groupBy("template").agg(
        F.sum("docs").alias("docs"), F.min("first").alias("first"), F.max("constants").alias("constants"), F.max("words").alias("words")).where(
        (F.col("docs") - 1) * F.col("constants") >= REPEATED_WORDS).where(F.col("constants") >= enough * F.col("words")).drop("words")
    return (both.select("id", "template").join(recurring, "template").groupBy("id")
            .agg(F.max(F.struct("docs", "template", F.col("first.key").alias("first"))).alias("found"))
            .select(F.col("id").alias("line"), "found.template", "found.docs", "found.first"))


def repeated_passages(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """key and place of the lines in passages that an earlier document also has.

    Passages are read from each line forwards and backwards, so that together
    they cover a shared stretch of lines from its first to its last.  Blank
    lines in between make no difference.  Passages of a single line are left to
    the templates.  The result reads the tables
    ``passages`` and ``shared`` of ``scratch``.
    """
    text, more = F.col("text"), F.length("passage") - F.length(F.replace("passage", F.lit("\n"), F.lit("")))
    lines = F.btrim(F.regexp_replace("passage", " *\n[ \n]*", "\n"), F.lit(" \n"))
    last = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    keyed = docs.select("doc_id", "text", _key().alias("key"), last.alias("last"))
    found = [keyed.select("doc_id", "key", "last", F.posexplode(
        F.regexp_extract_all(side, F.lit(PASSAGE), F.lit(1))).alias("at", "passage")).select(
        "doc_id", "key", F.xxhash64(lines, F.lit(way)).alias("passage"), start.alias("start"), more.alias("more")).where("more > 0")
        for way, side, start in ((0, text, F.col("at")), (1, F.reverse(text), F.col("last") - F.col("at") - more))]
    passages = scratch.store(found[0].union(found[1]), "passages")
    shared = passages.groupBy("passage").agg(
        F.min(F.struct("doc_id", "key"))["key"].alias("first"), F.min("key").alias("low"), F.max("key").alias("high"))
    shared = scratch.store(shared.where("low < high").select("passage", "first"), "shared")
    return passages.join(shared, "passage").where("key != first").select(
        "key", F.explode(F.sequence("start", F.col("start") + F.col("more"))).alias("place"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring templates and repeated passages removed from ``text``.

    The document with the smallest doc_id keeps the lines.  All rows
    and columns stay; a text of which only blank lines remain becomes empty, and a
    null text stays null.  Other blank lines are never dropped.  Rows that are repeated
    whole count as one document and are treated alike.  A null doc_id comes
    before others.  An existing n_chars column isn't updated.
    """
    scratch = Scratch(docs.sparkSession, "templates")
    recurring = scratch.store(line_templates(docs, scratch), "recurring").select("line", "first")
    scratch.remove("lines")
    key = _key().alias("key")
    held = docs.select("text", key).select("key", F.posexplode(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))).alias("place", "line"))
    places = held.join(recurring, "line").where("key != first").select("key", "place").union(repeated_passages(docs, scratch))
    dropped = scratch.store(places.groupBy("key").agg(F.collect_set("place").alias("places")), "dropped")
    scratch.remove("recurring", "passages", "shared")
    rows = docs.select(F.struct("*").alias("doc"), key).join(dropped, "key", "left")

    def stay(lines: Column) -> Column:
        """Lines whose places aren't dropped, found by hashing: the time grows with the lines, not with their square."""
        gone = F.filter("places", lambda place: F.length(F.trim(F.get(lines, place))) > 0)
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda place: F.get(lines, place))

    # The lines are bound to a lambda variable, so a text is split only once.
    left = F.array_join(F.transform(F.array(F.split("doc.text", "\n")), stay)[0], "\n")
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.when(left.rlike("[^ \n]"), left).otherwise(""))
    return rows.select(*(text.alias(name) if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns))


def drop_recurring_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that recur elsewhere."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
