"""Parse JSON payloads from low-cost devices, converting times to UTC and units to µg/m³.

A payload looks like ``{"time": "2024-03-02T10:15:00", "values": [{"pollutant": "no2", "value":
14.4, "unit": "ppb"}]}``. Its time ends in ``Z`` or an offset, or is in the sensor's time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.clock import parse_time
from hazemill.functions.values import evaluate_once, finite_or_null
from hazemill.operators.joins import join_lookup, collect_config_rows
from hazemill.schema import SENSOR_POLLUTANTS
from hazemill.session import allow_duplicate_json_keys, time_zone_ids

STATUS_OK = "ok"

_DEVICE_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d|)\z"
)


def build_unit_factor_map(unit_factors: DataFrame) -> Column:
    """Build a map literal from (pollutant, unit) to conversion factor."""
    entries = [
        literal
        for row in collect_config_rows(unit_factors, "unit factors")
        for literal in (F.lit([row.pollutant, row.unit]), F.lit(row.factor))
    ]
    return F.create_map(*entries).cast("map<array<string>, double>")


def measurements(messages: DataFrame, sensors: DataFrame, factors: Column) -> DataFrame:
    """Deduplicate messages and explode those with a valid timestamp to one row per measurement."""
    item = F.col("item")
    return (
        _decode_messages(messages.dropDuplicates(["message_id"]), sensors)
        .filter(F.isnotnull("measured_at"))
        .select("*", F.posexplode("items").alias("place", "item"))
        .select(
            "message_id",
            (F.col("place") + 1).alias("item_no"),
            "sensor_id",
            "measured_at",
            item["pollutant"].alias("pollutant"),
            item["unit"].alias("unit"),
            _to_concentration(item, factors).alias("concentration"),
        )
    )


def validated(messages: DataFrame, sensors: DataFrame, factors: Column) -> DataFrame:
    """Add a validation ``status`` and, for valid messages, the timestamp and four pollutants."""

    def first_value(name: str) -> Column:
        matches = F.filter("items", lambda item: item["pollutant"] == name)
        return F.get(
            F.transform(matches, lambda item: _to_concentration(item, factors)), 0
        )

    status = (
        F.when(F.isnull("body"), "bad_json")
        .when(F.isnull("listed"), "unknown_sensor")
        .when(F.isnull("measured_at"), "bad_time")
        .when(F.isnull(F.coalesce(*SENSOR_POLLUTANTS)), "no_values")
        .otherwise(STATUS_OK)
    )
    is_valid = F.col("status") == STATUS_OK
    value_cols = [
        F.when(is_valid, F.col(c)).alias(c) for c in ("measured_at", *SENSOR_POLLUTANTS)
    ]
    return (
        _decode_messages(messages, sensors)
        .withColumns({name: first_value(name) for name in SENSOR_POLLUTANTS})
        .withColumn("status", status)
        .select(*messages.columns, "status", *value_cols)
    )


def _decode_messages(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Parse ``body``, ``items`` and ``measured_at``, and flag registered sensors as ``listed``."""
    allow_duplicate_json_keys(messages.sparkSession)
    zone = F.col("time_zone")
    valid_zones = F.split(F.lit(" ".join(time_zone_ids(messages.sparkSession))), " ")
    sensor_zones = sensors.select(
        "sensor_id",
        F.lit(True).alias("listed"),
        F.when(F.array_contains(valid_zones, zone), zone).alias("time_zone"),
    )
    items = F.transform(
        F.try_variant_get("body", "$.values", "array<variant>"), _parse_item
    )
    return (
        join_lookup(messages, sensor_zones, ["sensor_id"])
        .withColumn(
            "body", evaluate_once(F.try_parse_json(F.format_string("[%s]", "payload")))
        )
        .withColumn(
            "body",
            evaluate_once(_extract_single_object(F.col("body"), F.col("payload"))),
        )
        .withColumn(
            "time", evaluate_once(F.try_variant_get("body", "$.time", "string"))
        )
        .withColumn("measured_at", evaluate_once(_to_utc(F.col("time"), zone)))
        .withColumn("items", evaluate_once(items))
    )


def _extract_single_object(json_array: Column, payload: Column) -> Column:
    """Unwrap a payload parsed inside a JSON array, or return null if it is not a single object.

    The parser ignores trailing content after a complete value. The array wrapper prevents that.
    """
    is_object = payload.rlike(r"(?s)^\s*\{.*\}\s*\z")
    is_single_value = F.isnull(F.try_variant_get(json_array, "$[1]", "variant"))
    return F.when(
        is_object & is_single_value, F.try_variant_get(json_array, "$[0]", "variant")
    )


def _parse_item(element: Column) -> Column:
    # Strings keep their quotes when serialized to JSON, so only JSON numbers cast successfully.
    value_json = F.to_json(F.try_variant_get(element, "$.value", "variant"))
    return F.struct(
        F.try_variant_get(element, "$.pollutant", "string").alias("pollutant"),
        F.try_variant_get(element, "$.unit", "string").alias("unit"),
        finite_or_null(value_json.try_cast("double")).alias("value"),
    )


def _to_concentration(item: Column, factors: Column) -> Column:
    return item["value"] * F.try_element_at(
        factors, F.array(item["pollutant"], item["unit"])
    )


def _to_utc(raw_time: Column, zone: Column) -> Column:
    """Convert a device timestamp to UTC.

    Ambiguous local times resolve to the earlier instant; times in a DST gap shift forward.
    """
    local_time = parse_time(F.regexp_extract(raw_time, _DEVICE_TIME_PATTERN, 1))
    offset = F.regexp_extract(raw_time, _DEVICE_TIME_PATTERN, 2)
    return (
        F.when(offset == "Z", local_time)
        .when(offset == "", F.convert_timezone(zone, F.lit("UTC"), local_time))
        .otherwise(local_time - offset.try_cast("interval hour to minute"))
    )
