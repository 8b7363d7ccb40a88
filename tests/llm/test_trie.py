"""The prefix trie against a dictionary of all prefixes, in one shard and in many."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from pitwall.llm import trie

SHAPE = "conv_id long, turn long, role string, text string, path int, words string"


def brute_force(conversations: dict[int, list]) -> set:
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(set)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)

    def below(prefix):
        yield prefix
        for child in children[prefix]:
            yield from below(child)

    def saved(p):
        return (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0

    return {(min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
             sum(not children[q] for q in below(p)), sum(map(saved, below(p))),
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p in members}


def made_up() -> dict[int, list]:
    """Made-up chat turns with common openings, copies, a long conversation and one without turns."""
    rng = random.Random(11)
    said = [("user", "hello there"), ("assistant", ""), ("user", "one  two\tthree"), ("", "x"), ("assistant", "x")]
    out = {i: [rng.choice(said[:2 + i % 4]) for _ in range(rng.randint(1, 6))] for i in range(150)}
    return out | {i: [said[0]] * 3 for i in range(200, 260)} | {300: [rng.choice(said) for _ in range(400)], 301: [], -5: [said[0]]}


@pytest.mark.parametrize("shard_turns", [trie.SHARD_TURNS, 100, 7])
def test_all_prefixes(spark, shard_turns):
    conversations = made_up()
    rows = [(c, d or None, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for d, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", 1, "x")], SHAPE)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(turns, ids, shard_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(conversations)


def test_empty_and_single(spark):
    none = spark.createDataFrame([], SHAPE)
    assert trie.prefix_trie(none).count() == 0
    rows = trie.prefix_trie(none, spark.createDataFrame([(4,), (11,)], "conv_id long")).collect()
    assert [tuple(r) for r in rows] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,11").hexdigest())]


def test_medians_cover_every_number_once():
    assert all(sorted(trie.medians(n)) == list(range(n)) for n in range(20)) and next(trie.medians(9)) == 4
