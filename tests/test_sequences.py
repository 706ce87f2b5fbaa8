"""Test that time series operations over daily buckets match the same operations over the full series."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from glidepath.operators.sequences import (
    Sessionizer,
    find_gap_starts,
    with_next,
    with_previous,
)
from tests.builders import DAY, make_df
from tests.compare import values

GAP_SECONDS = 600


@pytest.fixture(scope="module")
def series() -> dict[str, list[int]]:
    rng = random.Random(1)
    return {
        "all_week": list(range(-DAY, 6 * DAY, GAP_SECONDS)),
        "midnights": sorted(
            {DAY * rng.randint(0, 9) + rng.randint(-900, 900) for _ in range(60)}
        ),
        "on_the_limit": [
            DAY - 600,
            DAY,
            2 * DAY - 1,
            2 * DAY + 599,
            3 * DAY - 601,
            3 * DAY,
            3 * DAY + 601,
        ],
        "scattered": sorted(rng.sample(range(2 * DAY), 300)),
        "single": [5],
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return make_df(
        spark,
        ((key, time) for key in series for time in series[key]),
        "key string, time bigint",
    )


@pytest.mark.parametrize("reach", [GAP_SECONDS, DAY])
def test_lag_and_lead_cross_bucket_boundaries(rows, series, reach):
    expected = [
        (key, a, b)
        for key in series
        for a, b in pairwise(series[key])
        if b - a <= reach
    ]
    lag_df = with_previous(rows, ["key"], "time", reach, ["time"]).withColumn(
        "other", F.col("previous.time")
    )
    lead_df = with_next(rows, ["key"], "time", reach, ["time"]).withColumn(
        "other", F.col("next.time")
    )
    assert values(lag_df.dropna(), "key", "other", "time") == expected
    assert values(lead_df.dropna(), "key", "time", "other") == expected
    assert lag_df.count() == lead_df.count() == rows.count()


def test_gaps_end_at_next_row_regardless_of_duration(rows, series):
    intervals = (
        (key, a, b) for key in series for a, b in pairwise([*series[key], None])
    )
    expected = [
        (key, a, b) for key, a, b in intervals if b is None or b - a > GAP_SECONDS
    ]
    assert (
        values(
            find_gap_starts(rows, ["key"], "time", GAP_SECONDS),
            "key",
            "time",
            "resumed",
        )
        == expected
    )


def test_sessions_span_multiple_days(rows, series):
    expected = []
    for key, times in series.items():
        split_indices = np.flatnonzero(np.diff(times) > GAP_SECONDS) + 1
        expected += [
            (key, session[0], session[-1], len(session))
            for session in np.split(times, split_indices)
        ]
    sessionizer = Sessionizer(("key",), "time", GAP_SECONDS)
    sessions_df = sessionizer.merge(
        sessionizer.link(
            sessionizer.pieces(sessionizer.cut(rows), F.count("*").alias("rows"))
        ),
        F.min("run_start").alias("start"),
        F.max("piece_end").alias("end"),
        F.sum("rows").alias("rows"),
    )
    assert values(sessions_df, "key", "start", "end", "rows") == expected
