"""Driver strengths by the equations that only the right strengths satisfy."""

from __future__ import annotations

import math
import os

import pytest

from pitwall.operators.strength import driver_strengths

# Made-up teammates: two seasons of one pair, a chain, a driver who never won, and a pair apart from all others.
ROWS = [("ana", "ben", 7, 3), ("ana", "ben", 2, 1), ("ben", "cy", 4, 4), ("cy", "dee", 5, 0), ("dee", "eve", 0, 0),
        ("yan", "zoe", 1, 0)]
COLUMNS = "driver_a string, driver_b string, a_ahead long, b_ahead long"


def rated(spark, rows, folder, small_pairs):
    found = driver_strengths(spark.createDataFrame(rows, COLUMNS), str(folder), small_pairs).collect()
    assert len({r.driver_id for r in found}) == len(found)
    return {r.driver_id: r for r in found}


@pytest.mark.parametrize("small_pairs", [1000, 0])
def test_strengths_balance_wins_and_expected_wins(spark, tmp_path, small_pairs):
    found = rated(spark, ROWS, tmp_path / "all", small_pairs)
    assert {d: (r.duels, r.won) for d, r in found.items()} == {
        "ana": (13, 9), "ben": (21, 8), "cy": (13, 9), "dee": (5, 0), "yan": (1, 1), "zoe": (1, 0)}
    expected = dict.fromkeys(found, 0.0)
    for a, b, a_ahead, b_ahead in ROWS:
        if a_ahead + b_ahead:
            chance = found[a].strength / (found[a].strength + found[b].strength)
            expected[a] += (a_ahead + b_ahead) * chance
            expected[b] += (a_ahead + b_ahead) * (1 - chance)
    for driver, row in found.items():
        assert math.log(row.strength) == pytest.approx(row.won - expected[driver], abs=1e-4)


def test_reversed_duels_and_drivers_apart(spark, tmp_path):
    found = rated(spark, ROWS, tmp_path / "all", 1000)
    turned = rated(spark, [(a, b, y, x) for a, b, x, y in ROWS], tmp_path / "turned", 1000)
    assert all(turned[d].strength == pytest.approx(1 / r.strength, rel=1e-4) for d, r in found.items())
    alone = rated(spark, ROWS[-1:], tmp_path / "alone", 1000)
    assert all(r.strength == pytest.approx(found[d].strength, rel=1e-4) for d, r in alone.items())


@pytest.mark.parametrize("small_pairs", [1000, -1])
def test_no_duels(spark, tmp_path, small_pairs):
    assert rated(spark, [("dee", "eve", 0, 0)], os.path.join(tmp_path, "none"), small_pairs) == {}
