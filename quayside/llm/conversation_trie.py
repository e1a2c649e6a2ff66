"""Shared beginnings of conversations, as a trie of turns.

Many conversations begin alike: with the same instructions, a copied thread, or a
thread that was continued in several ways.  A node of the trie is one such
beginning; its counts say how many conversations share it and how much text a
store or a cache saves by keeping it once.

Equal conversations are counted first.  The distinct ones are sorted and cut into
shards of even size, so one beginning that very many share is spread over shards,
too.  Each shard packs its turns into a double-array trie and adds up its nodes.
Only the beginnings of a shard's first and last conversation can go on in another
shard; these few upper nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.scratch import Scratch

#: Turns of distinct conversations in a shard, about.
SHARD_TURNS = 200_000
#: A turn's role and text as so many bytes of their SHA-256.
KEY = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_FREE = -2


class DoubleArray:
    """A trie in two arrays: the child of ``state`` by ``turn`` is base[state] + turn, if check there names ``state``."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, "int64"), np.full(1024, _FREE)
        self.check[0] = -1  # the root
        self.first_free = self.end = 1

    def add_children(self, state: int, turns: list[int]) -> list[int]:
        """Place the children of a state by ascending turn numbers; returns their states."""
        if self.end + turns[-1] - turns[0] + 1 >= len(self.check):
            grown = len(self.check) + turns[-1] - turns[0] + 1
            self.base = np.append(self.base, np.zeros(grown, "int64"))
            self.check = np.append(self.check, np.full(grown, _FREE))
        while self.check[self.first_free] != _FREE:
            self.first_free += 1
        places = np.array(turns) - turns[0]
        at = self.first_free
        if (self.check[places + at] != _FREE).any():
            at = self.end  # nothing lies there yet
        places += at
        self.base[state] = at - turns[0]
        self.check[places] = state
        self.end = max(self.end, int(places[-1]) + 1)
        return places.tolist()

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of some states by one turn each; -1 where there is none."""
        places = self.base[states] + turns
        inside = (places >= 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == states), places, -1)


def build_trie(paths: list[list[int]]) -> DoubleArray:
    """The trie of some sorted, distinct sequences of turn numbers."""
    trie, open_nodes = DoubleArray(), [(0, 0, 0, len(paths))]
    while open_nodes:
        state, depth, first, last = open_nodes.pop()
        first += len(paths[first]) == depth  # the sequence that ends here comes first
        groups = [(turn, len(list(same))) for turn, same in groupby(paths[at][depth] for at in range(first, last))]
        if groups:
            turns = sorted(turn for turn, _ in groups)
            states = dict(zip(turns, trie.add_children(state, turns)))
            for turn, size in groups:
                open_nodes.append((states[turn], depth + 1, first, first + size))
                first += size
    return trie


def shard_nodes(paths: list[bytes], chars: list[list[int]], convs: np.ndarray, sizes: np.ndarray, ends: list[str]) -> dict[str, list]:
    """All nodes of a shard's sequences, with columns as in _SHARD.

    Nodes on the way to the first and the last sequence are ``upper``: their counts
    leave out other upper nodes below them, which are to be merged.
    """
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = lambda: len(numbers) + 1
    coded = [[numbers[path[at:at + KEY]] for at in range(0, len(path), KEY)] for path in paths]
    trie = build_trie(coded)
    total = len(trie.check)
    conv, count, text = np.full(total, np.iinfo("int64").max), np.zeros(total, "int64"), np.zeros(total, "int64")
    lengths = np.array([len(path) for path in coded])
    starts = np.cumsum(lengths) - lengths
    turns, turn_chars = (np.array([x for part in parts for x in part], "int64") for parts in (coded, chars))
    state, levels = np.zeros(len(paths), "int64"), []
    for depth in range(int(lengths.max()) + 1):  # all sequences go down one level at a time
        going = np.flatnonzero(lengths >= depth)
        if depth:
            place = starts[going] + depth - 1
            state[going] = trie.step(state[going], turns[place])
            text[state[going]] = turn_chars[place]
        np.minimum.at(conv, state[going], convs[going])
        np.add.at(count, state[going], sizes[going])
        levels.append(np.unique(state[going]))
    ended = dict(zip(state.tolist(), ends))

    keys: dict[int, bytes] = {}
    for path, codes in ((paths[0], coded[0]), (paths[-1], coded[-1])):
        at, digest = 0, hashlib.sha256()
        keys[0] = digest.digest()
        for depth, turn in enumerate(codes):
            at = int(trie.base[at]) + turn
            digest.update(path[depth * KEY:(depth + 1) * KEY])
            keys[at] = digest.copy().digest()
    upper = np.zeros(total, bool)
    upper[list(keys)] = True

    children, leaves = np.zeros(total, "int64"), np.zeros(total, "int64")
    saved = np.where(upper, 0, (count - 1) * text)
    for level in levels[:0:-1]:
        own = level[~upper[level]]
        leaves[own] += children[own] == 0
        for sums, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(sums, trie.check[own], part)

    nodes, depths = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    above = trie.check[nodes]
    inner = (above >= 0) & ~upper[above]
    return {"upper": upper[nodes], "key": [keys.get(node) for node in nodes.tolist()], "parent_key": [keys.get(node) for node in above.tolist()],
            "conv_id": conv[nodes], "parent_conv_id": pa.array(conv[above], mask=~inner), "depth": depths, "chars": text[nodes], "n_convs": count[nodes],
            "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "ends": [ended.get(node) for node in nodes.tolist()]}


_SHARD = ("upper boolean, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, chars long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends string")


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and turns (array of role and text) from a table with a row for each turn.

    Turns are in order of ``turn``, null first, then of role and text; null roles and
    texts become empty.  Repeated rows are turns of their own.  Rows without conv_id
    belong to no conversation and are left out.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def list_digests(members: DataFrame) -> DataFrame:
    """path and ends: the SHA-256 of the conv_ids with that path, ascending and joined by commas.

    A digest has to be taken in order.  The ids of a long list are sorted and joined
    by many tasks; one task then reads the joined parts one after the other.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            parts = [(path, [conv for _, conv in same]) for path, same in groupby(rows, key=lambda row: row[0])]
            yield pa.RecordBatch.from_arrays([
                pa.array([path for path, _ in parts], pa.binary()), pa.array([ids[0] for _, ids in parts], pa.int64()),
                pa.array([",".join(map(str, ids)) for _, ids in parts], pa.string())], ["path", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, running = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if own == path:
                    running.update(b",")
                else:
                    if running:
                        done.append((path, running.hexdigest()))
                    path, running = own, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())], ["path", "ends"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([running.hexdigest()])], ["path", "ends"])

    parts = members.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        join, "path binary, first long, ids string")
    return parts.repartition("path").sortWithinPartitions("path", "first").mapInArrow(digest, "path binary, ends string")


def merge_upper(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """The upper nodes of all shards, each once, with whole counts.

    What lies below a node is added up by doubling: after each round, a node holds
    the sums of twice as many levels.
    """
    merged = scratch.store(nodes.where("upper").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends")), "merged")
    more = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = scratch.store(
        merged.join(more, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")), "upper")
    sums = merged.select("key", F.col("parent_key").alias("up"), "n_leaves", "saved_tokens")
    levels = merged.agg(F.max("depth")).first()[0] or 0
    for turn in range(levels.bit_length()):
        below = sums.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        sums = scratch.store(
            sums.join(below, "key", "left").join(sums.select(F.col("key").alias("up"), F.col("up").alias("further")), "up", "left")
            .select("key", F.col("further").alias("up"), (F.col("n_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).alias("saved_tokens")), f"sums-{turn}")
        if turn:
            scratch.remove(f"sums-{turn - 1}")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return merged.drop("n_leaves", "saved_tokens").join(sums.drop("up"), "key").join(above, "parent_key", "left")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the ``conversations`` (conv_id, turns; see gather_turns).

    conv_id is the smallest member, which with ``depth`` (the number of turns) names
    the node; parent_conv_id does so for the beginning without the last turn.
    n_convs counts the members, n_children the ways they go on, n_leaves the ways they
    end without a longer one.  saved_tokens is the text, in characters, that is saved
    by keeping each turn from here on once; ends_sha256 digests the list of the members
    that end here.  The root (depth 0) has all conversations.

    Identifiers are whole numbers; a conversation without one is left out, one whose
    turns are null or empty only belongs to the root.  Rows that repeat a conv_id are
    members of their own.  Without conversations there is no node, not even a root.
    """
    scratch = Scratch(conversations.sparkSession, "trie")
    # The length of the role keeps role and text apart.
    key = lambda t: F.substring(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"]).cast("binary"), 256), 1, 2 * KEY)
    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    paths = scratch.store(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).select(
            "conv_id", F.unhex(F.array_join(F.transform("turns", key), "")).alias("path"),
            F.transform("turns", lambda t: F.length(t["text"])).alias("chars")), "paths")
    # Lists of members are found by a digest of the path, which may be long.
    named = F.unhex(F.sha2("path", 256))
    ends = list_digests(paths.select(named.alias("path"), "conv_id")).withColumnRenamed("path", "named")
    distinct = paths.groupBy("path", "chars").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")).withColumn("named", named)
    sequences = scratch.store(distinct.join(ends, "named").drop("named"), "sequences")
    shards = 1 + (sequences.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // SHARD_TURNS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [batch for batch in batches if len(batch)]) else None
        if table:
            nodes = shard_nodes(*(table[name].to_pylist() for name in ("path", "chars")),
                                *(table[name].to_numpy() for name in ("conv_id", "n")), table["ends"].to_pylist())
            kinds = {"boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
            whole = pa.table({name: pa.array(nodes[name], kinds[kind]) if not isinstance(nodes[name], pa.Array) else nodes[name]
                              for name, kind in map(str.split, _SHARD.split(", "))})
            yield from whole.to_batches(max_chunksize=10_000)

    nodes = scratch.store(sequences.repartitionByRange(shards, "path").sortWithinPartitions("path").mapInArrow(pack, _SHARD), "nodes")
    upper = scratch.store(merge_upper(nodes, scratch), "whole")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256")]
    lower = nodes.where("not upper")
    below_upper = lower.where("parent_key is not null").drop("parent_conv_id").join(
        upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    return upper.select(columns).union(lower.where("parent_key is null").select(columns)).union(below_upper.select(columns))
