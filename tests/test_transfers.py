"""Runoff transfers: known transfers are found again, and no other choice within the bounds fits better."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark import jobs
from tallyspark.operators.transfers import bounded_least_squares

from helpers import vote_row, write_case

DEPARTMENTS = [(1, "Uno", None, "A", "B"), (2, "Dos", None, None, None)]


def venue_rows(venue: int, first: dict[str, int], second: dict[str, int], dept: int = 1) -> list[tuple]:
    return [
        vote_row(venue, party, votes, pos, round=number, venue=venue, dept=dept)
        for number, counts in ((1, first), (2, second))
        for pos, (party, votes) in enumerate(counts.items())
    ]


def test_finds_the_transfers_that_made_the_runoff(spark, scratch_dir):
    # A keeps all its voters, B too, and those of "Más Ya" split 3 to 1.
    rows = []
    for venue, (a, b, c) in enumerate([(100, 40, 20), (40, 100, 60), (20, 20, 160), (80, 80, 40)], start=1):
        rows += venue_rows(venue, {"A": a, "B": b, "Más Ya": c // 2, "MAS  YA": c // 2}, {"a": a + 3 * c // 4, "B": b + c // 4})
    rows += venue_rows(9, {"A": 50, "D": 50}, {"A": 0, "B": 0})
    rows += venue_rows(1, {"A": 50}, {"A": 50}, dept=2)
    found = {r.party: r for r in jobs.runoff_transfers(spark, write_case(spark, scratch_dir, votes=rows + rows[:3], departments=DEPARTMENTS)).collect()}
    assert {p: r.round1_votes for p, r in found.items()} == {"A": 240, "B": 240, "MASYA": 280}
    assert {p: r.to_first for p, r in found.items()} == pytest.approx({"A": 1, "B": 0, "MASYA": 0.75}, abs=1e-6)
    assert {round(r.fit, 6) for r in found.values()} == {1.0}


def test_no_votes_give_no_rows(spark, scratch_dir):
    assert jobs.runoff_transfers(spark, write_case(spark, scratch_dir, departments=DEPARTMENTS)).collect() == []


@pytest.mark.parametrize("seed", range(16))
def test_bounded_least_squares_agree_with_a_direct_solver(seed):
    """Projected gradient steps on the rows themselves reach the same smallest sum."""
    draw = np.random.default_rng(seed)
    size = int(draw.integers(1, 7))
    x = draw.dirichlet(np.ones(size), 30)
    if seed % 4 == 0:
        x = np.hstack([x, x[:, :1]])
    y = np.clip(x @ draw.uniform(-0.5, 1.5, x.shape[1]) + draw.normal(0, 0.05, 30), 0, 1)
    found = bounded_least_squares(x.T @ x, x.T @ y)
    assert found.min() >= 0 and found.max() <= 1
    direct = np.full(x.shape[1], 0.5)
    rate = 1 / np.linalg.norm(x.T @ x, 2)
    for _ in range(20000):
        direct = np.clip(direct - rate * x.T @ (x @ direct - y), 0, 1)
    assert np.sum((x @ found - y) ** 2) <= np.sum((x @ direct - y) ** 2) + 1e-9
