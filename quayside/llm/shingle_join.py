"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when the sets of their five-word shingles overlap by a
threshold.  The join never forms the pairs of a group of copies:

1. Documents with equal sets become one *set*, named by a hash.
2. Shingles are counted over all sets.  One that only a single set has can't be
   shared, so sets in which too few shingles are shared drop out.
3. If two sets are similar enough, they also share one of their rarest
   shingles.  That ties the remaining sets into clusters that contain all links.
4. Inside a cluster, each set asks in how many inverted lists another occurs
   (a T-occurrence search): the short lists are merged, the few longest only
   probed for sets that can still reach the overlap.  Links inside what is
   connected already add nothing and aren't returned.

Very common shingles would bring most documents into one task.  They are found
first, and skip the count; there can only be few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm.components import connected_components
from quayside.llm.id_lists import text_slices
from quayside.llm.word_hashes import free_text_memory, hash_words, mix, slices
from quayside.llm.scratch import Scratch

WORDS = 5
#: A shingle in this share of the documents is common.
COMMON_SHARE = 0.01
#: Sets that one task compares at once; larger clusters are compared in blocks of this size.
BLOCK_SETS = 4000
#: Texts whose shingles a task holds at once.
SLICE_BYTES = 4 << 20
#: A common shingle's count; others stop one below, which is exact enough to find rare ones.
MOST = (1 << 16) - 1
#: Shingles that one task counts, about.
TASK_SHINGLES = 1_000_000


def shingle_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts have one shingle of all words."""
    sets = []
    for first, last in slices(texts):
        hashes, starts = hash_words(texts[first:last])
        long = np.zeros(max(0, len(hashes) - words + 1), "uint64")
        for at in range(words):
            long = mix(long + hashes[at:at + len(long)])
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start >= words:
                sets.append(np.unique(long[start:end - words + 1]))
            else:
                short = np.full(int(end > start), end - start, "uint64")
                for word in hashes[start:end]:
                    short = mix(short + word)
                sets.append(short)
    return sets


def _name(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype="uint64") + np.uint64(len(shingles))]))[0].astype("int64"))


def shingle_counts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles, set (a name for the set; null if empty) and common.

    ``common`` holds the shingles in at least COMMON_SHARE of some documents that
    were read together, with their number, in the row of the first of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                sets = shingle_sets(part.column("text").to_pylist(), words)
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                often = times >= max(8, COMMON_SHARE * len(sets))
                common = [{"shingle": int(s), "n": int(n)} for s, n in zip(found[often].astype("int64"), times[often])]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([common] + [None] * (len(sets) - 1), pa.list_(pa.struct({"shingle": pa.int64(), "n": pa.int64()})))],
                    ["doc_id", "n_shingles", "set", "common"])
                del sets, found, times
                free_text_memory()

    return docs.mapInArrow(count, "doc_id long, n_shingles long, set long, common array<struct<shingle long, n long>>")


def _cut(values: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.split(values, firsts[1:])]


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _short_names(names: np.ndarray) -> np.ndarray:
    """Half of each name's bits, changed where names read together would share them."""
    short = names.astype("uint32")
    while True:
        again = np.ones(len(short), bool)
        again[np.unique(short, return_index=True)[1]] = False
        if not again.any():
            return short
        short[again] += np.uint32(1)


_SENT = pa.schema({"part": pa.int64(), "slice": pa.int64(), "sets": pa.binary(), "shingles": pa.binary(), "counts": pa.binary(), "heads": pa.binary()})


def shared_shingles(docs: DataFrame, common: np.ndarray, total: int, threshold: int, words: int = WORDS) -> DataFrame:
    """set, size, shared and rare of every set that shares enough shingles to be linked.

    ``shared`` are its shingles that other sets have too, as bytes; ``rare`` so
    many of the rarest that a similar set must have one of them.  ``total`` is the
    number of shingles of all documents.

    The sets of texts read together are a slice.  It asks the tasks that count
    shingles which of its own occur in other sets, with eight bytes for each: half a
    name of the set, and of the shingle what the task's number doesn't tell.  Their
    answers meet again by slice.
    """
    parts = 1 + total // TASK_SHINGLES
    kinds = "part long, slice long, sets binary, shingles binary, counts binary, heads binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                sets = {_name(s): s for s in shingle_sets(part.column("text").to_pylist(), words) if len(s)}
                if sets:
                    names, sizes = np.array(list(sets), "int64"), np.array([len(s) for s in sets.values()])
                    short, shingles = _short_names(names), np.concatenate(list(sets.values()))
                    del sets
                    known, owner = np.isin(shingles, common), np.repeat(short, sizes)
                    to, code = (shingles % np.uint64(parts)).astype("int64"), (shingles // np.uint64(parts)).astype("uint32")
                    # Common shingles need no count: they go straight to their slice.
                    direct = (to[known] << 32 | code[known]).tobytes()
                    order = np.flatnonzero(~known)[np.argsort(to[~known], kind="stable")]
                    keys, firsts = np.unique(to[order], return_index=True)
                    own = [[-1 - number, number, owner[known].tobytes(), direct, np.full(known.sum(), MOST, "uint16").tobytes(),
                            np.column_stack([short, names, sizes]).astype("int64").tobytes()]]
                    asked = zip(keys.tolist(), _cut(owner[order], firsts), _cut(code[order], firsts)) if len(keys) else ()
                    rows = own + [[to, number, names, codes, None, None] for to, names, codes in asked]
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _SENT.types)], schema=_SENT)
                    del shingles, owner, known, to, code, order, rows, own, asked
                    number += 1
                free_text_memory()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iat[0])
        if part < 0:
            return rows
        sets, codes = _joined(rows["sets"], "uint32"), _joined(rows["shingles"], "uint32")
        held = np.unique(codes.astype("uint64") << np.uint64(32) | sets) >> np.uint64(32)  # copies of a set count once
        found, times = np.unique(held, return_counts=True)
        found, times = found[times > 1].astype("uint32"), np.minimum(times[times > 1], MOST - 1).astype("uint16")
        place = np.searchsorted(found, codes)
        keep = place < len(found)
        keep[keep] = found[place[keep]] == codes[keep]
        ends = np.cumsum(rows["sets"].map(len).to_numpy() // 4)
        firsts = np.append(0, np.cumsum(keep)[ends - 1])[:-1]
        out = pd.DataFrame({"part": part, "slice": rows["slice"], "sets": _cut(sets[keep], firsts), "shingles": _cut(codes[keep], firsts),
                            "counts": _cut(times[place[keep]], firsts), "heads": None})
        return out[out["sets"].map(len) > 0]

    def select(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        direct, asked = rows["part"] < 0, rows[rows["part"] >= 0]
        codes = np.repeat(asked["part"].to_numpy("int64") << 32, asked["sets"].map(len).to_numpy("int64") // 4) | _joined(asked["shingles"], "uint32")
        shingles = np.append(_joined(rows["shingles"][direct], "int64"), codes)
        sets, counts = _joined(rows["sets"], "uint32"), _joined(rows["counts"], "uint16")
        heads = {short: (name, size) for short, name, size in _joined(rows["heads"].dropna(), "int64").reshape(-1, 3).tolist()}
        order = np.lexsort((shingles, counts, sets))
        sets, shingles = sets[order], shingles[order]
        keys, firsts, found = np.unique(sets, return_index=True, return_counts=True)
        out = []
        for key, at, n in zip(keys.tolist(), firsts, found):
            name, size = heads[key]
            least = -(-threshold * size // 100)  # shingles that any similar set must share
            if n >= least:
                own = shingles[at:at + n]
                out.append((name, size, np.unique(own).tobytes(), own[:n - least + 1]))
        return pd.DataFrame(out, columns=["set", "size", "shared", "rare"])

    answers = docs.mapInArrow(send, kinds).groupBy("part").applyInPandas(count, kinds)
    selected = answers.groupBy("slice").applyInPandas(select, "set long, size long, shared binary, rare array<long>")
    return selected.groupBy("set").agg(*(F.first(name).alias(name) for name in ("size", "shared", "rare")))  # of all slices


def similar_sets(rows: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """Links that connect the similar ones of some sets (columns set, size, shared), by DivideSkip."""
    rows = rows.drop_duplicates("set").sort_values(["size", "set"], ignore_index=True)
    names, sizes = rows["set"].tolist(), rows["size"].to_numpy()
    own = [np.frombuffer(shared, "uint64") for shared in rows["shared"]]
    _, lists_of = np.unique(np.concatenate(own), return_inverse=True)
    ends = np.cumsum([len(s) for s in own])
    holder = np.repeat(np.arange(len(own)), [len(s) for s in own])
    order = np.argsort(lists_of, kind="stable")
    members, lengths = holder[order], np.bincount(lists_of)  # each inverted list is in ascending order
    starts = np.cumsum(lengths) - lengths
    root = list(range(len(own)))

    def find(at: int) -> int:
        while root[at] != at:
            root[at] = root[root[at]]
            at = root[at]
        return at

    links = []
    for at in range(len(own) - 1):
        mine = lists_of[ends[at] - len(own[at]):ends[at]]
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        least = -(-2 * threshold * int(sizes[at]) // (100 + threshold))  # partners are no smaller
        longest = int(lengths[mine[-1]])
        long = min(least - 1, int(least / (0.05 * np.log2(longest + 1) + 1))) if longest > 50 else 0
        short = mine[:len(mine) - long]
        merged = np.concatenate([members[starts[i]:starts[i] + lengths[i]] for i in short])
        counts = np.bincount(merged, minlength=len(own))
        others = np.flatnonzero(counts[at + 1:] >= least - long) + at + 1
        overlap = counts[others]
        for i in mine[len(mine) - long:]:
            members_i = members[starts[i]:starts[i] + lengths[i]]
            place = np.minimum(np.searchsorted(members_i, others), len(members_i) - 1)
            overlap = overlap + (members_i[place] == others)
        for other in others[(100 + threshold) * overlap >= threshold * (sizes[at] + sizes[others])].tolist():
            a, b = find(at), find(other)
            if a != b:
                root[b] = a
                links.append((names[at], names[other]))
    return pd.DataFrame(links, columns=["a", "b"])


def near_copies(docs: DataFrame, threshold: int = 80, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached by links, where
    two documents link if 100 * shared shingles >= threshold * all their
    shingles.  Null, empty and blank texts have no shingles and stay alone.  Rows
    that repeat a doc_id are kept and compared like others; a null doc_id never
    names a component unless all its rows are null.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = scratch.store(shingle_counts(docs, words), "documents")
    total, shingles = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = counted.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(8, COMMON_SHARE * total))  # so few that their documents' mean size / COMMON_SHARE bounds them
    common = np.array([row[0] for row in common.select("shingle").collect()], "int64").view("uint64")

    shared = scratch.store(shared_shingles(docs, common, shingles, threshold, words), "shared")
    rare = shared.select("set", F.explode("rare").alias("shingle"))
    first = rare.groupBy("shingle").agg(F.min("set").alias("first"))
    clusters = connected_components(rare.join(first, "shingle").select(F.col("set").alias("a"), F.col("first").alias("b")))

    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    grouped = (shared.drop("rare").join(clusters.withColumnRenamed("node", "set"), "set").join(sizes, "root")
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("low", F.least(own, "other")).withColumn("high", F.greatest(own, "other")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return similar_sets(rows, threshold)

    links = grouped.select("root", "low", "high", "set", "size", "shared").groupBy("root", "low", "high").applyInPandas(
        search, "a long, b long")
    linked = connected_components(links).select(F.col("node").alias("set"), "root")
    scratch.remove("shared")

    rows = counted.drop("common").join(linked, "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = rows.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(named, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the smallest doc_id stays.

    A document without doc_id only stays if its group has none with one.  Rows
    that repeat a whole document stay or go together.  All columns are kept.
    """
    # Documents without identifier come after all others, by a hash of their text.
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1)))
    rows = docs.select(F.struct("*").alias("doc"), own.alias("own"))
    stays = near_copies(docs.select(own.alias("doc_id"), "text"), threshold).where("doc_id = component_id")
    return rows.join(stays.select(F.col("doc_id").alias("own")).distinct(), "own", "left_semi").select("doc.*")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
