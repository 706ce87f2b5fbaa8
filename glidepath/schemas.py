"""Schemas of a position report at each ingestion stage: poll response, message, lake file and raw table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# State vector fields, in the order the feed sends them.
VECTOR_FIELDS: dict[str, DataType] = {
    "icao24": StringType(),
    "callsign": StringType(),
    "origin_country": StringType(),
    "time_position": LongType(),
    "last_contact": LongType(),
    "longitude": DoubleType(),
    "latitude": DoubleType(),
    "baro_altitude": DoubleType(),
    "on_ground": BooleanType(),
    "velocity": DoubleType(),
    "true_track": DoubleType(),
    "vertical_rate": DoubleType(),
    "sensors": StringType(),
    "geo_altitude": DoubleType(),
    "squawk": StringType(),
    "spi": BooleanType(),
    "position_source": LongType(),
}

REPORT_FIELDS: dict[str, DataType] = {**VECTOR_FIELDS, "poll_timestamp": LongType()}

# Natural key of a report: one aircraft in one poll. All versions of a report share this key.
REPORT_KEY = ("icao24", "poll_timestamp")

# A report's position in its source. `source_index` disambiguates reports that share an offset, such as vectors
# in one poll response or messages from different topic partitions. Sources with unique offsets omit it.
SOURCE_POSITION = ("source_offset", "source_index")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SNAPSHOT_SCHEMA = _build_schema(
    snapshot_id=LongType(),
    poll_timestamp=LongType(),
    received_at=TimestampType(),
    body=StringType(),
)

MESSAGE_SCHEMA = _build_schema(
    source_offset=LongType(),
    source_index=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    appended_at=TimestampType(),
)

LAKE_SCHEMA = _build_schema(
    source_offset=LongType(), **REPORT_FIELDS, ingested_at=StringType()
)

RAW_SCHEMA = _build_schema(
    source_offset=LongType(), **REPORT_FIELDS, ingested_at=TimestampType()
)

# Schemas of a single-table lake export, which includes each row's source file name, and of the bucket listing.
LAKE_EXPORT_SCHEMA = StructType(
    [*LAKE_SCHEMA, *_build_schema(category=LongType(), object_name=StringType())]
)
LISTING_SCHEMA = _build_schema(
    object_name=StringType(), created_at=TimestampType(), size_bytes=LongType()
)


def merge_schemas(
    schema: StructType, other: StructType | list[StructField]
) -> StructType:
    """Append the columns found only in `other` as nullable fields. Raise TypeError if a column's type differs."""
    existing_types = {field.name: field.dataType.simpleString() for field in schema}
    for field in other:
        incoming_type = field.dataType.simpleString()
        if existing_types.get(field.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {field.name} cannot change from {existing_types[field.name]} to {incoming_type}"
            )
    new_fields = [
        StructField(field.name, field.dataType)
        for field in other
        if field.name not in existing_types
    ]
    return StructType([*schema, *new_fields])
