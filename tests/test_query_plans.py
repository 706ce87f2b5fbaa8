"""Check Spark physical plans for the optimisations that keep queries efficient on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from glidepath.analytics.tracks import build_track_points
from glidepath.catalog import QUERIES
from glidepath.models.staging import stage
from tests.builders import make_raw_df, make_report


@pytest.fixture
def plan(spark, captures, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, str(captures / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the physical operator names, ordered from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_duplicates_are_dropped_before_shuffle(plan):
    operators = get_plan_operators(plan("staged_states"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_scan_prunes_unused_columns(plan):
    [schema] = re.findall(r"ReadSchema: (.*)", plan("hourly_traffic"))
    assert not re.search("sensors|callsign|squawk|geo_altitude|true_track", schema)


def test_filter_on_parsed_values_does_not_reparse_json(plan):
    assert plan("bounding_box_filter").count("from_json") == plan(
        "snapshot_parse"
    ).count("from_json")


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "seconds_apart", [60, 700], ids=["one_endless_track", "many_tracks"]
)
def test_track_points_for_single_address_avoid_partition_skew(spark, seconds_apart):
    poll_timestamps = F.explode(
        F.sequence(F.lit(0), F.lit(99_999 * seconds_apart), F.lit(seconds_apart)).cast(
            "array<bigint>"
        )
    )
    points_df = build_track_points(
        stage(
            make_raw_df(spark, [make_report()]).withColumn(
                "poll_timestamp", poll_timestamps
            )
        ),
        ["latitude"],
    )
    partition_ids = points_df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == 100_000 and partition_ids.value_counts().max() < 30_000
