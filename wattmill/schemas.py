"""Explicit schemas for all library inputs, avoiding the cost and unreliability of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
POINT = ArrayType(DOUBLE)
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The 54 fields of a workout record, in the order in which the fitness service sends them.
RECORD_FIELDS: dict[str, DataType] = {
    "id": LONG,
    "achievement_count": LONG,
    "athlete": struct(id=LONG, resource_state=LONG),
    "athlete_count": LONG,
    "average_speed": DOUBLE,
    "average_watts": DOUBLE,
    "comment_count": LONG,
    "commute": BOOLEAN,
    "device_watts": BOOLEAN,
    "distance": DOUBLE,
    "elapsed_time": LONG,
    "elev_high": DOUBLE,
    "elev_low": DOUBLE,
    "end_latlng": POINT,
    "external_id": STRING,
    "flagged": BOOLEAN,
    "gear_id": STRING,
    "has_kudoed": BOOLEAN,
    "hide_from_home": BOOLEAN,
    "kilojoules": DOUBLE,
    "kudos_count": LONG,
    "manual": BOOLEAN,
    "map": struct(id=STRING, polyline=STRING, summary_polyline=STRING),
    "max_speed": DOUBLE,
    "max_watts": LONG,
    "moving_time": LONG,
    "name": STRING,
    "photo_count": LONG,
    "private": BOOLEAN,
    "sport_type": STRING,
    "start_date": TIMESTAMP,
    "start_date_local": TIMESTAMP_NTZ,
    "start_latlng": POINT,
    "timezone": STRING,
    "total_elevation_gain": DOUBLE,
    "total_photo_count": LONG,
    "trainer": BOOLEAN,
    "type": STRING,
    "upload_id": LONG,
    "upload_id_str": STRING,
    "weighted_average_watts": LONG,
    "workout_type": LONG,
    "utc_offset": DOUBLE,
    "location_city": STRING,
    "location_state": STRING,
    "location_country": STRING,
    "pr_count": LONG,
    "suffer_score": LONG,
    "has_heartrate": BOOLEAN,
    "average_heartrate": DOUBLE,
    "max_heartrate": LONG,
    "average_cadence": DOUBLE,
    "from_accepted_tag": BOOLEAN,
    "visibility": STRING,
}

# Channels in raw samples and bundles. `time` is the offset in seconds from the workout's start.
CHANNEL_TYPES: dict[str, DataType] = {
    "time": LONG,
    "watts": LONG,
    "heartrate": LONG,
    "temp": LONG,
    "cadence": LONG,
    "velocity_smooth": DOUBLE,
    "altitude": DOUBLE,
    "moving": BOOLEAN,
}

# Channels with a dedicated column in the sample store. Longs widen to doubles to avoid rounding.
STORED_CHANNEL_TYPES: dict[str, DataType] = {
    **{
        name: DOUBLE if data_type == LONG else data_type
        for name, data_type in CHANNEL_TYPES.items()
    },
    "distance": DOUBLE,
    "grade_smooth": DOUBLE,
    "latlng": POINT,
}

# Sample store column that maps any additional channel names to their non-null, JSON-encoded values.
OTHER_CHANNELS_COLUMN = "other_channels"

ACTIVITY_SCHEMA = struct(**RECORD_FIELDS, athlete_id=LONG)
SAMPLE_SCHEMA = struct(activity_id=LONG, **CHANNEL_TYPES)
STORED_SAMPLE_SCHEMA = struct(
    activity_id=LONG, **STORED_CHANNEL_TYPES, other_channels=MapType(STRING, STRING)
)
DELIVERY_SCHEMA = struct(
    delivery_id=LONG,
    activity_id=LONG,
    athlete_id=LONG,
    landed_at=TIMESTAMP,
    payload=STRING,
)
BUNDLE_SCHEMA = struct(
    bundle_id=LONG,
    activity_id=LONG,
    landed_at=TIMESTAMP,
    **{name: ArrayType(data_type) for name, data_type in CHANNEL_TYPES.items()},
)
CHANNEL_FILE_SCHEMA = struct(activity_id=LONG, body=STRING)
ZONE_SCHEME_SCHEMA = struct(
    scheme_id=LONG,
    athlete_id=LONG,
    metric=STRING,
    valid_from=TIMESTAMP,
    breaks=ArrayType(LONG),
)
DELETION_SCHEMA = struct(activity_id=LONG, deleted_at=TIMESTAMP)


def add_reason_field(schema: StructType) -> StructType:
    """Return the schema for rejected rows: the original fields plus a rejection reason."""
    return StructType([*schema.fields, StructField("reason", STRING)])
