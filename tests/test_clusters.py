"""Clusters of correlated tickers, on invented correlations and on the price tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from barlytics.plans import queries


def check(rows, strong):
    """Every cluster holds strong pairs only, no two clusters could be joined, names and sizes fit."""
    clusters = defaultdict(set)
    for r in rows:
        clusters[r.sector, r.cluster].add(r.ticker)
    assert sum(map(len, clusters.values())) == len(rows)
    for r in rows:
        own = clusters[r.sector, r.cluster]
        assert (r.cluster, r.size) == (min(own), len(own))

    def joined(sector, tickers):
        return all((sector, *sorted(pair)) in strong for pair in combinations(tickers, 2))

    for (sector, _), own in clusters.items():
        assert joined(sector, own)
    for ((s1, _), one), ((s2, _), two) in combinations(clusters.items(), 2):
        assert s1 != s2 or not joined(s1, one | two)
    return clusters


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_price_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    pairs = queries.sector_pair_correlation(spark, folder).where("stock_1 < stock_2 and correlation >= 0.5").collect()
    rows = queries.sector_correlation_clusters(spark, folder).collect()
    assert rows
    check(rows, {(r.sector, r.stock_1, r.stock_2) for r in pairs})
