"""The trie of conversation beginnings against a plain dictionary of prefixes.  All chat turns are made up."""

import hashlib
import random

import pytest

from quayside.llm import conversation_trie

TURNS = "conv_id long, turns array<struct<role string, text string>>"


def plain_nodes(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    below = {path: [] for path in members}
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    children = {path: sum(len(other) == len(path) + 1 for other in below[path]) for path in members}
    return sorted((min(held), len(path), min(members[path[:-1]]) if path else None, len(held), children[path],
                   sum(children[other] == 0 for other in below[path]),
                   sum((len(members[other]) - 1) * len(other[-1][1]) for other in below[path] if other),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()) for path, held in members.items())


def made_up(seed, size):
    draw = random.Random(seed)
    turn = lambda: (draw.choice(("user", "assistant")), draw.choice(("hi", "Hé", "日本", "", "a b", "x" * 40)))
    start = [turn() for _ in range(3)]
    found = [(i, start[:draw.randint(0, 3)] + [turn() for _ in range(draw.choice((0, 1, 2, 4)))]) for i in range(size)]
    found += [(1000 + i, start + [("user", "again")] * 3) for i in range(size // 2)]  # many copies
    return found + [(-5, [("user", "x")] * 70), (5000, None), (5001, []), (5002, [(None, None), ("user", None)]), (3, start)]


@pytest.mark.parametrize("shard_turns", [200_000, 60])
def test_equals_a_dictionary_of_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    conversations = made_up(4, 150)
    table = spark.createDataFrame([*conversations, (None, [("user", "lost")])], TURNS).repartition(4)
    found = conversation_trie.prefix_nodes(table)
    assert sorted(map(tuple, found.collect()), key=lambda row: (row[0], row[1])) == plain_nodes(conversations)


def test_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def test_gather_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "b"), (1, 0, None, None), (1, 2, "user", "c"), (None, 1, "user", "x"), (2, 1, "a", "b")]
    table = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, turns int")
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in conversation_trie.gather_turns(table).collect()}
    assert found == {1: [("user", "b"), ("", ""), ("user", "c"), ("user", "c")], 2: [("a", "b")]}


def test_double_array_finds_only_its_own_sequences():
    draw = random.Random(6)
    paths = sorted({tuple(draw.choices(range(1, 30), k=draw.randint(0, 5))) for _ in range(3000)})
    trie = conversation_trie.build_trie([list(path) for path in paths])
    prefixes = {path[:depth] for path in paths for depth in range(len(path) + 1)}
    assert (trie.check != conversation_trie._FREE).sum() == len(prefixes)
    for _ in range(3000):
        path, state = draw.choices(range(1, 32), k=3), [0]
        for depth, turn in enumerate(path, 1):
            state = trie.step(state, turn)
            assert (state[0] >= 0) == (tuple(path[:depth]) in prefixes)
            if state[0] < 0:
                break
