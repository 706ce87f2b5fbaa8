"""Parse poll responses: JSON documents whose `states` field holds one positional array per aircraft.

Each response is processed independently, so all transformations also work on streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from glidepath.functions.coercion import coerce, parse_json_strict, let
from glidepath.functions.numbers import sum_or_zero
from glidepath.functions.text import trim_white_space
from glidepath.operators.rows import evaluate_once
from glidepath.schemas import VECTOR_FIELDS
from glidepath.settings import PROBE_BOX, Box

_FIELD_INDEX = {name: index for index, name in enumerate(VECTOR_FIELDS)}

# Patterns for a JSON string starting with "[", and for JSON text up to the next unquoted separator.
_QUOTED_BRACKET = r'"(\[|\\u005[bB])'
_UP_TO_SEPARATOR = r'\G(?:[^",:]++|"(?:[^"\\]++|\\.)*+")*+[,:]'


def _parse_states(body: Column, data_type: ArrayType) -> Column:
    """Parse `states` as `data_type`. Return an empty array if absent, or null on bad JSON or a type mismatch."""
    document = parse_json_strict(body, {"states": data_type})
    return let(
        document,
        lambda parsed: F.when(
            parsed.isNotNull(), F.coalesce(parsed["states"], F.array())
        ),
    )


def _unpack_vector(text: Column, variant: Column) -> Column:
    """Return the values of a `states` element, given as both text and variant, or null if it is not an array."""

    def is_array(path: str) -> Column:
        return F.to_json(F.try_variant_get(variant, path, "variant")).startswith("[")

    def nullify_non_array_sensors(value: Column, index: Column) -> Column:
        sensors_index = _FIELD_INDEX["sensors"]
        return F.when((index != sensors_index) | is_array(f"$[{sensors_index}]"), value)

    return F.when(
        is_array("$"),
        F.transform(F.from_json(text, "array<string>"), nullify_non_array_sensors),
    )


@cache
def _parse_vectors() -> Column:
    """Parse each element of `states` into an array of strings. Return null if the body is malformed.

    Most bodies hold an array of arrays and take a fast path that parses them once. However, parsing as strings
    cannot distinguish a real array from a stringified one, so bodies with such a string or a non-array element
    fall back to element-wise parsing.
    """
    body = F.col("body")
    vector_type = ArrayType(StringType())
    fast_path = F.when(
        ~body.rlike(_QUOTED_BRACKET), _parse_states(body, ArrayType(vector_type))
    )
    slow_path = F.zip_with(
        _parse_states(body, vector_type),
        F.from_json(body, "states array<variant>")["states"],
        _unpack_vector,
    )
    non_array_fallback = F.when(
        parse_json_strict(body, {"states": StringType()}).isNotNull(), F.array()
    )
    return F.coalesce(fast_path, slow_path, non_array_fallback)


def _with_vectors(snapshots: DataFrame) -> DataFrame:
    return evaluate_once(snapshots, "vectors", _parse_vectors())


def _count_vectors(vectors: Column) -> Column:
    return F.coalesce(F.array_size(vectors), F.lit(0)).cast("bigint")


def _is_complete_vector(vector: Column) -> Column:
    return F.array_size(vector) >= len(VECTOR_FIELDS)


def _extract_field(vector: Column, name: str) -> Column:
    """Extract a named field from a state vector and coerce it to its declared type."""
    text = F.get(vector, _FIELD_INDEX[name])
    if name != "sensors":
        return coerce(text, VECTOR_FIELDS[name])
    return F.when(
        text.startswith("[") & (text != "[]"),
        F.regexp_replace(text, _UP_TO_SEPARATOR, "$0 "),
    )


@cache
def _report_columns() -> tuple[Column, ...]:
    return tuple(
        _extract_field(F.col("vector"), name).alias(name) for name in VECTOR_FIELDS
    )


def parse_snapshots(
    snapshots: DataFrame, observation: Observation | str | None = None
) -> DataFrame:
    """Return one typed report per state vector, with its `state_index` and the response's ID and timestamps.

    Malformed responses and incomplete vectors are dropped, extra values are ignored, and values of the wrong
    type become null. A non-empty sensor list becomes a JSON string. If `observation` is given, its `vectors`
    metric counts all received vectors, including dropped ones.
    """
    responses = _with_vectors(snapshots)
    if observation:
        responses = responses.observe(
            observation, sum_or_zero(F.array_size("vectors")).alias("vectors")
        )
    return (
        responses.select("*", F.posexplode("vectors").alias("state_index", "vector"))
        .where(_is_complete_vector(F.col("vector")))
        .select(
            "snapshot_id",
            F.col("state_index").cast("bigint"),
            *_report_columns(),
            "poll_timestamp",
            "received_at",
        )
    )


def compute_vector_metrics(snapshots: DataFrame) -> DataFrame:
    """Count received and dropped vectors, produced reports, and reports missing `icao24` for each response."""
    complete_vectors = F.filter("vectors", _is_complete_vector)
    missing_icao24 = F.filter(
        complete_vectors,
        lambda vector: F.coalesce(_extract_field(vector, "icao24"), F.lit("")) == "",
    )
    received_count = _count_vectors(F.col("vectors"))
    produced_count = _count_vectors(complete_vectors)
    status = (
        F.when(F.isnull("vectors"), "unreadable")
        .when(produced_count == 0, "empty")
        .otherwise("produced")
    )
    return _with_vectors(snapshots).select(
        "snapshot_id",
        "poll_timestamp",
        status.alias("status"),
        received_count.alias("vector_count"),
        (received_count - produced_count).alias("dropped_count"),
        produced_count.alias("total_records"),
        _count_vectors(missing_icao24).alias("unknown_keys"),
        F.when(produced_count > 0, F.col("received_at")).alias("ingested_at"),
    )


def probe_coverage(
    snapshots: DataFrame, box: Box = PROBE_BOX, sample_size: int = 3
) -> DataFrame:
    """Count each response's aircraft in the bounding box and return the first `sample_size`, ranked from 1.

    A response with no matches still yields a row with rank 0, because the probe exists to detect coverage gaps.
    """

    def is_in_box(vector: Column) -> Column:
        return (
            _is_complete_vector(vector)
            & _extract_field(vector, "latitude").between(box.south, box.north)
            & _extract_field(vector, "longitude").between(box.west, box.east)
        )

    sample_fields = (
        "icao24",
        "callsign",
        "origin_country",
        "longitude",
        "latitude",
        "baro_altitude",
        "velocity",
    )
    return (
        evaluate_once(_with_vectors(snapshots), "found", F.filter("vectors", is_in_box))
        .select(
            "*",
            F.posexplode_outer(F.slice("found", 1, sample_size)).alias(
                "position", "vector"
            ),
        )
        .select(
            "snapshot_id",
            F.coalesce(F.col("position") + 1, F.lit(0))
            .cast("bigint")
            .alias("sample_rank"),
            _count_vectors(F.col("found")).alias("aircraft_found"),
            *(
                _extract_field(F.col("vector"), name).alias(name)
                for name in sample_fields
            ),
        )
        .withColumn(
            "callsign",
            F.when(
                F.col("sample_rank") > 0,
                F.coalesce(trim_white_space("callsign"), F.lit("")),
            ),
        )
    )
