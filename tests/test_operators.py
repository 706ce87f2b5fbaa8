"""Test generic operators against brute-force results, with thresholds low enough to exercise every split."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from glidepath.operators.components import with_components
from glidepath.operators.percentiles import compute_exact_percentiles
from glidepath.operators.polylines import simplify
from glidepath.operators.rows import semi_join, not_matching, union_by_name
from tests.brute_force import component_labels, douglas_peucker
from tests.builders import make_df
from tests.compare import collect_dicts, values


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_df(
        spark,
        [("a", 1), ("a", 1), ("a", None), (None, None), ("b", 1)],
        "name string, number int",
    )
    right_df = make_df(
        spark, [("a", 1), ("a", 1), (None, None)], "name string, number int"
    )
    join_keys = left_df.columns
    assert values(semi_join(left_df, right_df, join_keys), *join_keys) == [
        (None, None),
        ("a", 1),
        ("a", 1),
    ]
    assert values(not_matching(left_df, right_df, join_keys), *join_keys) == [
        ("a", None),
        ("b", 1),
    ]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    old_df = make_df(spark, [(1, "x")] * 2, "a int, b string")
    new_df = make_df(spark, [(True, "y", 2)], "c boolean, b string, a int")
    assert values(union_by_name([old_df, new_df]), "a", "b", "c") == [
        (1, "x", None),
        (1, "x", None),
        (2, "y", True),
    ]


def _make_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(2)
    return {
        "no_edges": [],
        "shuffled_chain": list(pairwise(rng.sample(range(1000), 1000))),
        "star_and_loops": [(999, node) for node in range(500, 999)]
        + [(7, 7), (8, 9), (9, 8)],
        "sparse": [(rng.randrange(1000), rng.randrange(1000)) for _ in range(600)],
    }


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("edges", _make_graphs().values(), ids=_make_graphs())
def test_connected_components_are_labelled_by_minimum_node_id(spark, edges):
    edges_df = make_df(spark, edges, "source bigint, target bigint").repartition(8)
    labelled_df = with_components(spark.range(1000), "id", edges_df)
    assert dict(values(labelled_df, "id", "component")) == component_labels(
        range(1000), edges
    )


@pytest.mark.usefixtures("many_tasks")
def test_percentiles_are_exact_for_skewed_group_spanning_many_ranges(spark):
    rng = random.Random(4)
    groups = {
        "hot": [float(rng.randrange(-500, 3000)) for _ in range(5000)] + [7.0] * 2500,
        "pair": [1.0, 2.0],
        "same": [3.5] * 10,
        "single": [-4.0],
    }
    quantiles = {"least": 0, "p10": 0.1, "median": 0.5, "p99": 0.99, "most": 1}
    df = make_df(
        spark,
        ((key, value) for key in groups for value in groups[key]),
        "key string, value double",
    )
    actual = collect_dicts(
        compute_exact_percentiles(
            df.groupBy("key", "value").count(), ["key"], "value", quantiles
        ),
        "key",
    )
    for row, group in zip(actual, groups.values(), strict=True):
        assert row["count"] == len(group)
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(group, list(quantiles.values()))
        )


@pytest.mark.parametrize("points_per_task", [10_000, 150])
def test_single_task_and_distributed_simplify_match_douglas_peucker(
    spark, points_per_task
):
    rng = random.Random(5)
    polylines = {
        "closed_loop": [
            (math.cos(math.tau * step / 64), math.sin(math.tau * step / 64))
            for step in [*range(64), 0]
        ],
        "equal_peaks": [(0.0, 0.0), (1.0, 0.11), (1.1, 0.11), (2.0, 0.0)],
        "out_and_back": [(0.0, 0.0), (5.0, 0.0), (1.0, 0.0)],
        "pair": [(0.0, 0.0), (0.0, 0.0)],
        "parked": [(1.0, 1.0)] * 200,
        "point": [(3.0, 4.0)],
        "walk": [
            tuple(point)
            for point in np.cumsum(
                [[rng.gauss(0, 0.1) for _ in "xy"] for _ in range(400)], 0
            )
        ],
    }
    points = (
        (name, index, *point)
        for name, line in polylines.items()
        for index, point in enumerate(line)
    )
    points_df = make_df(
        spark, points, "name string, point_index bigint, x double, y double"
    )
    simplified_df = simplify(points_df, ["name"], "x", "y", 0.1, points_per_task)
    expected = [
        (name, index)
        for name, line in polylines.items()
        for index in douglas_peucker(line, 0.1)
    ]
    assert values(simplified_df, "name", "point_index") == expected
