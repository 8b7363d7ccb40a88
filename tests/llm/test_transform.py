"""Repeated windows by every way of comparing them, against looking them up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm import passages, repeats, substrings
from pitwall.llm.transform import equal_windows

RNG = random.Random(8)


def test_numbers_are_equal_where_windows_are():
    """Short texts of few different bytes, with zero and the largest byte, empty ones and copies."""
    for _ in range(150):
        length, letters = RNG.choice([1, 2, 5, 9, 20]), RNG.choice([b"a", b"ab", b"\0\xff", b"abcd"])
        base = bytes(RNG.choices(letters, k=40))
        texts = [base[RNG.randint(0, 30):][:RNG.randint(0, 30)] for _ in range(RNG.randint(1, 6))]
        texts.append(bytes(RNG.choices(letters, k=RNG.randint(1, 40))))
        found = equal_windows(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]), length)
        pairs, begin = set(), 0
        for text in texts:
            pairs |= {(text[k:k + length], int(found[begin + k])) for k in range(len(text) - length + 1)}
            begin += len(text)
        assert len({w for w, _ in pairs}) == len({n for _, n in pairs}) == len(pairs)


@pytest.mark.parametrize("kind, unit", [(repeats.Windows(substrings.byte_units, 100, 33), 1), (repeats.Windows(passages.word_units, 20, 6), 8)])
@pytest.mark.parametrize("held, transformed", [(1 << 20, 1 << 20), (1 << 20, 300), (400, 300), (400, 1 << 20)])
def test_windows_of_blocks_with_one_anchor(spark, kind, unit, held, transformed):
    """Held together, cut between anchors, and spread over tasks, all find the same repeats."""
    rng = np.random.default_rng(4)
    base = rng.integers(0, 3, 400, dtype=np.uint8)
    # Equal windows always have one anchor, so blocks with different anchors get different bytes.
    rows = [(i % 3, i, 10 * i, base[a:a + kind.length + int(rng.integers(0, 60))] + np.uint8(i % 3 * 3))
            for i, a in enumerate(rng.integers(0, 150, 25).tolist())]
    table = spark.createDataFrame([(a, i, s, bytearray(p.astype(np.uint8 if unit == 1 else np.uint64).tobytes()))
                                   for a, i, s, p in rows], "anchor long, doc_id long, start int, piece binary")
    found, spread = set(), {}
    for r in repeats.settle(table, kind, held, transformed).collect():
        if r.open:
            spread.setdefault((r.one, r.two), []).append((r.doc_id, r.start))
        else:
            found |= {(r.doc_id, r.start + k) for k in range(r.windows)}
    found |= {place for places in spread.values() for place in places if place != min(places)}
    seen, expected = set(), set()
    for anchor, i, start, piece in rows:
        for k in range(len(piece) - kind.length + 1):
            window = anchor, piece[k:k + kind.length].tobytes()
            if window in seen:
                expected.add((i, start + k))
            seen.add(window)
    assert expected and found == expected
