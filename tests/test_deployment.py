"""Test the scheduled jobs end to end through the library API and the CLI."""

import json
import os
from pathlib import Path

import pytest

from glidepath.cli import main
from tests.builders import (
    DAY,
    HOUR,
    timestamp_at,
    day,
    epoch_seconds_at,
    place,
    make_state_vector,
)
from tests.compare import values


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs the CLI and returns its exit code and stdout."""

    def run_cli(*args) -> tuple[int, str]:
        exit_code = main(list(map(str, args)))
        return exit_code, capsys.readouterr().out

    return run_cli


def test_ingested_json_files_are_queryable_with_sql(command, tmp_path):
    input_path = tmp_path / "inbox" / f"{epoch_seconds_at(0)}.json"
    input_path.parent.mkdir()
    input_path.write_text(
        json.dumps(
            {
                "states": [
                    make_state_vector(),
                    make_state_vector(icao24="def456", **place(50)),
                    [],
                ]
            },
            indent=1,
        )
    )
    os.utime(input_path, (epoch_seconds_at(2), epoch_seconds_at(2)))
    settings_path = tmp_path / "airport.toml"
    settings_path.write_text("radius_km = 30")

    exit_code, output = command(
        "increment",
        tmp_path,
        "--inbox-format=json",
        "--settings",
        settings_path,
        "--as-of",
        timestamp_at(60),
    )
    assert exit_code == 0
    assert (
        json.loads(output)["produced"].items()
        >= {"success_count": 2, "error_count": 1, "total_count": 3}.items()
    )
    targets = [
        step["target"].partition(f"{tmp_path}/")[2]
        for step in json.loads(output)["steps"]
    ]
    assert targets == ["log", "lake/raw/aircraft_states", "raw"]
    assert "produce" in command("runs", tmp_path)[1]

    counts_sql = "SELECT concat((SELECT count(*) FROM active_aircraft), ' seen, ', sum(total_observations), ' near')"
    assert (
        "2 seen, 1 near"
        in command(
            "sql",
            tmp_path,
            f"{counts_sql} FROM hourly_traffic",
            "--as-of",
            timestamp_at(602),
        )[1]
    )
    assert (
        "0 seen, 1 near"
        in command(
            "sql",
            tmp_path,
            f"{counts_sql} FROM hourly_traffic",
            "--as-of",
            timestamp_at(603),
        )[1]
    )
    assert command("stream", tmp_path, "health")[0] == 0
    assert list(Path(tmp_path, "streams", "health").rglob(f"arrival_date={day(0)}"))


def test_named_query_runs_on_capture(command, captures):
    exit_code, output = command("query", "lake_inventory", captures / "sf0.001")
    assert exit_code == 0 and "missing_hours" in output
