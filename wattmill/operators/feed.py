"""Validation, deduplication and versioning of the raw workout feed.

A delivery is *readable* if its payload is one well-formed JSON object with a valid ``start_date``.
A workout's *current* delivery is its readable delivery with the highest ``delivery_id``, so an
invalid delivery never supersedes a valid one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from wattmill import schemas
from wattmill.core.joins import lookup_join
from wattmill.core.ordered import Ordering
from wattmill.core.scratch import checkpoint
from wattmill.core.sizing import repartition_if_small
from wattmill.functions.json_text import (
    is_json_object,
    evaluate_once,
    parse_fields,
    typed_field,
)

# A change to any of these fields counts as an edit of the workout.
EDITABLE_FIELDS = ("start_date", "name", "sport_type", "kilojoules")

_ALL_FIELDS = tuple(schemas.RECORD_FIELDS)


def checked(feed: DataFrame) -> DataFrame:
    """Validate payloads, adding ``start_date`` and a rejection ``reason`` (null if readable)."""
    parsed_payload = parse_fields(
        "payload", schemas.struct(start_date=schemas.TIMESTAMP)
    )
    feed = repartition_if_small(feed, "delivery_id")
    parsed = feed.withColumn(
        "_parsed", evaluate_once(when(is_json_object("payload"), parsed_payload))
    )
    start_date = typed_field(col("_parsed.start_date"), schemas.TIMESTAMP)
    with_start_date = parsed.withColumn("start_date", start_date)
    reason = (
        when(col("payload").isNull() | (col("payload") == ""), "empty")
        .when(col("_parsed").isNull(), "malformed")
        .when(col("start_date").isNull(), "bad_start")
    )
    return with_start_date.withColumn("reason", reason).drop("_parsed")


def filter_readable(feed: DataFrame) -> DataFrame:
    """Return the readable deliveries with their ``start_date``."""
    return checked(feed).filter(col("start_date").isNotNull()).drop("reason")


def unreadable(feed: DataFrame) -> DataFrame:
    """Return the unreadable deliveries with their rejection ``reason``."""
    return checked(feed).filter(col("start_date").isNull()).drop("start_date")


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return each workout's latest readable delivery, partially deduplicating before the shuffle."""
    return newest(filter_readable(feed))


def newest(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``activity_id``, keeping the row with the highest ``delivery_id``."""
    values = struct(*(name for name in deliveries.columns if name != "activity_id"))
    latest = deliveries.groupBy("activity_id").agg(
        max_by(values, "delivery_id").alias("newest")
    )
    return latest.select("activity_id", "newest.*")


def with_record(
    deliveries: DataFrame, fields: Sequence[str] = _ALL_FIELDS
) -> DataFrame:
    """Parse payload fields into a ``record`` struct. Missing or wrongly typed fields are null."""
    schema = schemas.struct(**{name: schemas.RECORD_FIELDS[name] for name in fields})
    parsed = deliveries.withColumn(
        "record", evaluate_once(parse_fields("payload", schema))
    )
    typed = [
        typed_field(col(f"record.{f.name}"), f.dataType).alias(f.name) for f in schema
    ]
    return parsed.withColumn("record", struct(*typed))


def to_activities(
    deliveries: DataFrame, fields: Sequence[str] = _ALL_FIELDS
) -> DataFrame:
    """Convert readable deliveries to activity records, taking IDs from the delivery metadata."""
    fields = [name for name in fields if name != "id"]
    return with_record(deliveries, fields).select(
        col("activity_id").alias("id"), "record.*", "athlete_id"
    )


def statuses(feed: DataFrame) -> DataFrame:
    """Label each delivery as ``current``, ``superseded``, or with its rejection reason."""
    validated = checkpoint(checked(feed).select("delivery_id", "activity_id", "reason"))
    latest_ids = (
        validated.filter(col("reason").isNull())
        .groupBy("activity_id")
        .agg(F.max("delivery_id").alias("newest_id"))
    )
    status = when(col("delivery_id") == col("newest_id"), "current").otherwise(
        "superseded"
    )
    return lookup_join(validated, latest_ids, ["activity_id"], "left").select(
        "delivery_id", "activity_id", coalesce("reason", status).alias("status")
    )


def editable_content() -> Column:
    """Return the editable fields as a struct, so they can be compared null-safely."""
    return struct(*EDITABLE_FIELDS)


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per workout version and its validity period.

    A readable delivery starts a new version if its editable fields differ from the previous one's.
    """
    delivery_order = Ordering(["activity_id"], ["delivery_id"])
    deliveries = with_record(filter_readable(feed), EDITABLE_FIELDS)
    # Slicing reads its input twice, so checkpoint the parsed payloads first.
    deliveries = checkpoint(
        deliveries.select("activity_id", "delivery_id", "landed_at", "record")
    )
    deliveries = delivery_order.sliced(deliveries)
    deliveries = delivery_order.earlier(
        deliveries, previous=(F.max, struct("delivery_id", "record"))
    )
    is_new_version = ~col("record").eqNullSafe(col("previous.record"))
    deliveries = checkpoint(
        deliveries.withColumn("opens", is_new_version).drop("previous")
    )

    version_start = when(col("opens"), struct("delivery_id", "landed_at"))
    deliveries = delivery_order.so_far(
        deliveries, version=(F.sum, col("opens").cast("int"))
    )
    deliveries = delivery_order.later(deliveries, successor=(F.min, version_start))
    versions = deliveries.groupBy("activity_id", "version").agg(
        any_value("record").alias("record"),
        count("*").alias("delivery_count"),
        min_by("landed_at", "delivery_id").alias("valid_from"),
        F.max("successor.landed_at").alias("valid_to"),
    )
    return versions.select(
        "activity_id",
        col("version").cast("int"),
        "record.*",
        "delivery_count",
        "valid_from",
        "valid_to",
    )
