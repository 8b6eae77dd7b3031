"""Decoding permissive JSON payloads, quarantine reasons and the codec law."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import decode
from tests.rows import messages, naive, reading

# Each case changes one thing in a valid message (made-up readings).
CASES = [
    (b'{"timestamp": "2024-01-01T10:00:00.123456", "location": "A", "sensor_type": "traffic", "value": 57}',
     (naive("2024-01-01 10:00:00.123456"), "A", "traffic", 57)),
    (b'{"timestamp": "2024-01-01 10:00:00", "location": "A", "sensor_type": "traffic", "value": 57}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", 57)),
    (b'{"timestamp": 1704103200, "location": "A", "sensor_type": "traffic", "value": 57}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", 57)),
    (b'{"timestamp": "2024-01-01T10:00:00+02:00", "location": "A", "sensor_type": "traffic", "value": 57}',
     (naive("2024-01-01 08:00:00"), "A", "traffic", 57)),
    (b'{"timestamp": "soon", "location": "A", "sensor_type": "traffic", "value": 57}',
     (None, "A", "traffic", 57)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": 5.5}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": 5.0}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": "5"}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": 2147483648}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": null}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "Value": 5}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", None)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A", "sensor_type": "traffic", "value": -5}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", -5)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": 7, "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 10:00:00"), "7", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "A ", "sensor_type": "Traffic", "value": 5, "fw": "1.2"}',
     (naive("2024-01-01 10:00:00"), "A ", "Traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00", "location": "Z\xc3\xbcrich", "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 10:00:00"), "Zürich", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00Z", "location": "A", "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 10:00:00"), "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01", "location": "A", "sensor_type": "traffic", "value": 5}',
     (None, "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00.1234567", "location": "A", "sensor_type": "traffic", "value": 5}',
     (None, "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10", "location": "A", "sensor_type": "traffic", "value": 5}',
     (None, "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-0110:00:00", "location": "A", "sensor_type": "traffic", "value": 5}',
     (None, "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01 T10:00:00", "location": "A", "sensor_type": "traffic", "value": 5}',
     (None, "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00+0200", "location": "A", "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 08:00:00"), "A", "traffic", 5)),
    (b'{"timestamp": "2024-01-01T10:00:00+02", "location": "A", "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 08:00:00"), "A", "traffic", 5)),
    (b'{"timestamp": 1704103200.5, "location": 7.10, "sensor_type": "traffic", "value": 5}',
     (naive("2024-01-01 10:00:00.500000"), "7.10", "traffic", 5)),
    (b'{"timestamp": "1704103200", "location": "7.10", "sensor_type": 1e3, "value": 5}',
     (None, "7.10", "1e3", 5)),
    (b'{"meta": {"location": 1.5}, "location": "7.10", "sensor_type": -0, "value": 5}', (None, "7.10", "-0", 5)),
    (b'{"meta": {"location": 1.50}, "location": 7.10, "note": "\\"location\\": 9.90", "sensor_type": 1.0E+2}',
     (None, "7.10", "1.0E+2", None)),
    (b'{"timestamp": true, "location": "a", "value": 5}', (None, "a", None, 5)),
    (b' {"value": 5}\n', (None, None, None, 5)),
    (b'{}', (None, None, None, None)),
]

# Payloads that are not JSON objects, with their quarantine reason.
BROKEN = [
    (b"not json", "invalid_json"),
    (b'{"timestamp": "2024-01-01T10", "locat', "invalid_json"),
    (b"[1, 2, 3]", "not_object"),
    (b"7", "not_object"),
    (b'"text"', "not_object"),
    (b"", "empty"),
    (None, "null"),
    (b"\x00\x01garbage\xff", "invalid_json"),
    (b'{"location": "caf\xe9", "value": 3}', "invalid_json"),
    (b'{"value": 3} more', "invalid_json"),
    (b'{"value": 3}{"value": 4}', "invalid_json"),
    (b'{"value": 3},{"value": 4}', "invalid_json"),
    (b'{"value": 3}] x', "invalid_json"),
    (b'{"a": 1},{"end": true}],[', "invalid_json"),
    (b'1,{"end": 5}],[', "invalid_json"),
    (b"{'value': 3}", "invalid_json"),
    (b'{"value": NaN}', "invalid_json"),
    (b"12 34", "invalid_json"),
    (b"   ", "invalid_json"),
    (b"null", "not_object"),
]


def test_permissive_decoding(spark):
    df = messages(spark, [p for p, _ in CASES])
    got = {r["msg_id"]: tuple(r)[1:] for r in decode.decode_readings(df).collect()}
    for i, (_, expected) in enumerate(CASES, start=1):
        assert got[i] == expected, CASES[i - 1][0]


def test_non_objects_decode_to_nulls_and_are_quarantined(spark):
    df = messages(spark, [p for p, _ in BROKEN] + [CASES[0][0]])
    decoded = decode.decode_readings(df).collect()
    assert all(tuple(r)[1:] == (None, None, None, None) for r in decoded if r["msg_id"] <= len(BROKEN))
    reasons = {r["msg_id"]: r["reason"] for r in decode.malformed_messages(df).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(BROKEN, start=1)}


def test_sensor_filter_is_exact(spark):
    payloads = [reading("2024-01-01T10:00:00", "A", 1, st) for st in ["traffic", "Traffic", " traffic", "weather"]]
    payloads += [b'{"timestamp": "2024-01-01T10:00:00", "value": 1}', b"not json"]
    kept = decode.traffic_readings(messages(spark, payloads)).collect()
    assert [r["msg_id"] for r in kept] == [1]


def test_quality_counts(spark):
    payloads = [reading("2024-01-01T10:00:00", "A", 1), reading("soon", None, None),
                reading("2024-01-01T10:00:00", "A", 1, "weather"), b"[1]", None]
    row = decode.decode_quality_counts(messages(spark, payloads)).first().asDict()
    assert row == {"messages": 5, "undecodable": 2, "null_timestamp": 1, "null_location": 1,
                   "null_value": 1, "not_traffic": 1, "usable": 1}


def test_quality_counts_of_empty_input(spark):
    row = decode.decode_quality_counts(messages(spark, [reading("x", "A", 1)]).limit(0)).first()
    assert row["messages"] == 0 and row["usable"] == 0


def test_duplicates_compare_exact_bytes(spark):
    a = reading("2024-01-01T10:00:00", "A", 1)
    b = a.replace(b": ", b":")
    df = messages(spark, [a, a, b, a, b"", b""])
    rows = decode.duplicate_payloads(df).collect()
    assert [(bytes(r["payload"]), r["copies"], r["first_msg_id"]) for r in rows] == [(a, 3, 1)]


def test_duplicates_are_dealt_by_their_size(spark):
    payloads = [reading("2024-01-01T10:00:00", f"L{i}", i) for i in range(2000)]
    often = reading("2024-01-01T10:00:00", "often", 1)
    found = decode.duplicate_payloads(messages(spark, payloads + payloads + [often] * 500), part_bytes=10_000)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2001
    assert {r["copies"] for r in rows if bytes(r["payload"]) != often} == {2}
    assert [(r["copies"], r["first_msg_id"]) for r in rows if bytes(r["payload"]) == often] == [(500, 4001)]
    assert max(Counter(r["task"] for r in rows).values()) < 100


@pytest.mark.parametrize("column", ["timestamp", "location", "sensor_type", "value"])
def test_decoded_schema_is_fixed(spark, column):
    df = decode.decode_readings(messages(spark, [b"not json"]))
    assert column in df.columns
    assert dict(df.dtypes)[column] == {"timestamp": "timestamp", "location": "string",
                                       "sensor_type": "string", "value": "int"}[column]
    assert df.filter(F.col(column).isNotNull()).count() == 0
