"""The request schedule against a plain loop over all requests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sightline.operators.budget import fit_into_periods
from sightline.plans import schedule


def plain_periods(requests, costs, budget, first_is_spent=False):
    """``{(kind, item): period}`` by adding up costs one request at a time."""
    order = {kind: i for i, kind in enumerate(costs)}
    period, spent, found = 0, budget if first_is_spent else 0, {}
    for kind, item in sorted(requests, key=lambda r: (order[r[0]], r[1])):
        if spent + costs[kind] > budget:
            period, spent = period + 1, 0
        spent += costs[kind]
        found[kind, item] = period
    return found


@pytest.mark.parametrize("seed", range(6))
def test_periods_match_a_running_sum(spark, seed):
    rng = random.Random(seed)
    costs = {"a": rng.randint(1, 7), "b": rng.randint(1, 7), "c": rng.randint(1, 7)}
    budget = rng.randint(7, 30)
    requests = [(kind, f"{i:03}") for kind in costs for i in range(rng.choice([0, 1, 9, 60]))]
    rng.shuffle(requests)
    table = spark.createDataFrame(requests, "kind string, item string")
    found = fit_into_periods(table, costs, budget, first_is_spent=seed % 2 == 1).collect()
    assert {(r["kind"], r["item"]): r["period"] for r in found} == plain_periods(requests, costs, budget, seed % 2 == 1)
    assert all(r["cost"] == costs[r["kind"]] for r in found)


def test_costs_must_fit_and_be_known(spark):
    table = spark.createDataFrame([("a", "1")], "kind string, item string")
    with pytest.raises(ValueError, match="does not fit"):
        fit_into_periods(table, {"a": 11}, 10)
    with pytest.raises(ValueError, match="no cost"):
        fit_into_periods(table, {"b": 1}, 10)
