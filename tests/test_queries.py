"""Each job with a DuckDB statement gives the same rows as that statement.

Runs over the sf0.01 tables and over the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import data_dir

from curata.plans import curation, quality


def test_sketch_cut_points_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = curation.stress_cut_points_approx(spark, folder).first()
    levels = sorted(
        r[0]
        for r in curation.curate(spark.read.parquet(f"{folder}/stress_responses.parquet")).df.select("stress_level").collect()
        if r[0] is not None and r[0] == r[0]
    )
    n = len(levels)
    assert approx.n == n
    for q, p in ((approx.q1, 0.33), (approx.q2, 0.66)):
        first = levels.index(q) + 1
        last = n - levels[::-1].index(q)
        assert any(abs(r - p * n) <= 0.05 * n for r in range(first, last + 1))
    labels = curation.stress_buckets_approx(spark, folder)
    order = {"low": 0, "moderate": 1, "high": 2}
    pairs = sorted({(r.stress_level, order[r.stress_bucket]) for r in labels.where("stress_bucket IS NOT NULL").collect()})
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
