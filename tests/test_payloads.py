"""Tests for device payload decoding. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from hazemill.plans.ingest import payloads
from tests.tables import at, create_df, values

BERLIN, NO_ZONE, BAD_ZONE, UNLISTED = 1, 2, 3, 4
NO2_MEASUREMENT = {"pollutant": "no2", "value": 10, "unit": "ppb"}


def payload(time="2024-01-01T12:00:00Z", items=(NO2_MEASUREMENT,)) -> str:
    return json.dumps({"time": time, "values": items})


@pytest.fixture
def decode(spark):
    zones = {BERLIN: "Europe/Berlin", NO_ZONE: None, BAD_ZONE: "Mars/Olympus"}
    sensors = create_df(
        spark, "sensors", [{"sensor_id": s, "time_zone": z} for s, z in zones.items()]
    )
    factors = payloads.build_unit_factor_map(
        create_df(spark, "unit_factors", [("no2", "ppb", 2.0)])
    )

    def run(transform, messages):
        rows = [
            (message_id, sensor_id, at(0), text)
            for message_id, (sensor_id, text) in enumerate(messages)
        ]
        return transform(create_df(spark, "mqtt_messages", rows), sensors, factors)

    return run


def test_converts_device_timestamps_to_utc(decode):
    expected_utc = {
        "2024-01-01T12:00:00Z": datetime(2024, 1, 1, 12),
        "2024-01-01T12:00:00+05:45": datetime(2024, 1, 1, 6, 15),
        "2024-01-01T23:45:00-00:30": datetime(2024, 1, 2, 0, 15),
        "2024-07-01T12:00:00": datetime(2024, 7, 1, 10),
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 1, 30),
        "2024-10-27T02:30:00": datetime(2024, 10, 27, 0, 30),
    }
    df = decode(
        payloads.measurements, [(BERLIN, payload(time)) for time in expected_utc]
    )
    assert values(df, "message_id", "measured_at") == list(
        enumerate(expected_utc.values())
    )


def test_converts_only_json_numbers_with_known_units(decode):
    overrides = [
        {},
        {"value": 1.5e1},
        {"value": "10"},
        {"value": True},
        {"unit": "PPB"},
    ]
    items = [
        *(NO2_MEASUREMENT | override for override in overrides),
        {"value": 1},
        None,
    ]
    df = decode(payloads.measurements, [(UNLISTED, payload(items=items))])
    assert values(df, "item_no", "unit", "concentration") == [
        (1, "ppb", 20),
        (2, "ppb", 30),
        (3, "ppb", None),
        (4, "ppb", None),
        (5, "PPB", None),
        (6, None, None),
        (7, None, None),
    ]


def test_validation_assigns_first_matching_status(decode):
    cases = [
        (BERLIN, None, "bad_json"),
        (BERLIN, "", "bad_json"),
        (UNLISTED, payload()[:-2], "bad_json"),
        (BERLIN, payload() + "}", "bad_json"),
        (BERLIN, payload() + "," + payload(), "bad_json"),
        (BERLIN, "[1]", "bad_json"),
        (UNLISTED, payload("never"), "unknown_sensor"),
        (None, payload(), "unknown_sensor"),
        (BERLIN, "{}", "bad_time"),
        (BERLIN, payload("2024-02-30T00:00:00Z"), "bad_time"),
        (NO_ZONE, payload("2024-01-01T12:00:00"), "bad_time"),
        (BAD_ZONE, payload("2024-01-01T12:00:00"), "bad_time"),
        (BERLIN, payload(items=None), "no_values"),
        (
            BERLIN,
            payload(items=[NO2_MEASUREMENT | {"value": "high"}, NO2_MEASUREMENT]),
            "no_values",
        ),
        (NO_ZONE, f" {payload()}\n", "ok"),
        (BERLIN, '{"firmware": "1", "firmware": "2", ' + payload()[1:], "ok"),
    ]
    df = decode(payloads.validated, [case[:2] for case in cases])
    assert values(df, "message_id", "status", "no2") == [
        (message_id, status, 20 if status == "ok" else None)
        for message_id, (*_, status) in enumerate(cases)
    ]
