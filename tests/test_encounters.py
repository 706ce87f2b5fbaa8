"""Test encounter counts and links against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from glidepath.operators import encounters
from glidepath.operators.encounters import count_encounters, link_encounters
from tests.brute_force import component_labels, great_circle_km
from tests.builders import HOUR, make_df
from tests.compare import values

RADIUS_KM, HEIGHT_LIMIT = 15, 150


@pytest.fixture(scope="module")
def stays() -> list[tuple]:
    """Generate two dense clusters partly in range of each other, sparse outliers, and ties in time and height."""
    rng = random.Random(3)
    records = []
    for stay_id in range(2500):
        centre_lat, spread = rng.choice([(0, 0.01), (0, 0.01), (0.135, 0.01), (0, 2.0)])
        start = 10 * rng.randrange(400) + rng.choice([0] * 9 + [9 * HOUR])
        end = start + rng.choice(
            [0, 0, 0, 10, 20, 2 * HOUR if stay_id % 50 == 0 else 0]
        )
        position = centre_lat + rng.uniform(-spread, spread), 179.99 + rng.uniform(
            -spread, spread
        )
        records.append(
            (
                stay_id,
                start,
                end,
                position[0],
                (position[1] + 180) % 360 - 180,
                75.0 * rng.randrange(9),
            )
        )
    return records


@pytest.fixture(scope="module")
def rows(spark, stays):
    schema = "id bigint, start bigint, end bigint, latitude double, longitude double, height double"
    return make_df(spark, stays, schema)


@pytest.fixture(scope="module")
def meetings(stays) -> list[tuple]:
    overlapping_pairs = (
        (a, b) for a, b in combinations(stays, 2) if a[1] <= b[2] and b[1] <= a[2]
    )
    return [
        (a, b)
        for a, b in overlapping_pairs
        if great_circle_km(*a[3:5], *b[3:5]) <= RADIUS_KM
    ]


@pytest.mark.parametrize("block_size", [10_000, 900, 90])
def test_counts_match_brute_force(rows, stays, meetings, block_size):
    encounter_counts = Counter()
    ahead_counts = Counter()
    same_level_counts = Counter()
    for stay, neighbour in meetings + [pair[::-1] for pair in meetings]:
        encounter_counts[stay[0]] += 1
        ahead_counts[stay[0]] += neighbour[1] < stay[1]
        same_level_counts[stay[0]] += abs(neighbour[5] - stay[5]) < HEIGHT_LIMIT
    counts_df = count_encounters(rows, RADIUS_KM, HEIGHT_LIMIT, block_size)
    expected = [
        (
            stay_id,
            encounter_counts[stay_id],
            ahead_counts[stay_id],
            same_level_counts[stay_id],
        )
        for stay_id in range(len(stays))
    ]
    assert values(counts_df, "id", "met", "ahead", "level") == expected


@pytest.mark.parametrize("block_size", [10_000, 900, 90])
def test_links_preserve_connected_components_with_fewer_edges(
    rows, stays, meetings, block_size
):
    edges = values(link_encounters(rows, RADIUS_KM, block_size), "source", "target")
    nodes = range(len(stays))
    assert component_labels(nodes, edges) == component_labels(
        nodes, [(a[0], b[0]) for a, b in meetings]
    )
    assert len(edges) < len(meetings)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_location_is_partitioned_by_tile(spark, capsys):
    skewed_df = spark.range(3000).selectExpr(
        "id", "0L start", "60L end", "1D latitude", "2D longitude", "900D height"
    )
    counts_df = count_encounters(skewed_df, RADIUS_KM, HEIGHT_LIMIT, block_size=500)
    assert values(counts_df, "met", "ahead", "level") == [(2999, 0, 2999)] * 3000
    counts_df.explain()
    assert re.search(
        r"Exchange hashpartitioning\(hour#\w+, tile#", capsys.readouterr().out
    )


@pytest.mark.parametrize("others", [10, 300])
def test_height_limit_boundary_is_consistent_across_group_sizes(spark, others):
    height_expr = (
        "CASE id WHEN 0 THEN 1900.2D WHEN 1 THEN 2050.2D ELSE 2900D END height"
    )
    stays_df = spark.range(2 + others).selectExpr(
        "id", "0L start", "60L end", "1D latitude", "2D longitude", height_expr
    )
    assert values(
        count_encounters(stays_df, RADIUS_KM, HEIGHT_LIMIT).where("id < 2"), "level"
    ) == [1, 1]


@pytest.mark.parametrize("size", [1000, 4000])
def test_dense_cluster_replication_is_bounded_regardless_of_block_count(
    spark, monkeypatch, size
):
    rng = np.random.RandomState(size)
    start = rng.choice([3000, 3599, 3600, 3700], size)
    end = start + rng.choice([0, 1, 599], size)
    height = rng.randint(10_000, 30_000, size) / 10
    records = zip(
        range(size),
        start.tolist(),
        end.tolist(),
        rng.uniform(1, 1.001, size),
        [2.0] * size,
        height,
    )
    cluster_df = make_df(
        spark,
        records,
        "id bigint, start bigint, end bigint, latitude double, longitude double, height double",
    )
    tiled_dfs = []
    original_into_tiles = encounters._into_tiles
    with monkeypatch.context() as patch:
        patch.setattr(
            encounters,
            "_into_tiles",
            lambda *dfs: tiled_dfs.append(original_into_tiles(*dfs)) or tiled_dfs[-1],
        )
        counts_df = count_encounters(
            cluster_df, RADIUS_KM, HEIGHT_LIMIT, block_size=100
        )
        edges_df = link_encounters(cluster_df, RADIUS_KM, block_size=100)
    assert all(df.count() <= 6 * size for df in tiled_dfs)

    overlaps = (
        (start[:, None] <= end) & (start <= end[:, None]) & ~np.eye(size, dtype=bool)
    )
    masks = (
        overlaps,
        overlaps & (start < start[:, None]),
        overlaps & (abs(height - height[:, None]) < HEIGHT_LIMIT),
    )
    assert values(counts_df, *counts_df.columns) == list(
        zip(range(size), *(mask.sum(axis=1) for mask in masks))
    )
    single_component_edges = [(0, node) for node in range(size)]
    nodes = range(size)
    assert component_labels(
        nodes, values(edges_df, "source", "target")
    ) == component_labels(nodes, single_component_edges)
