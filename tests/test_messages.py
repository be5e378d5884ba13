"""Test the message wire format. All payloads, including invalid ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from roadcast import schemas
from roadcast.operators.messages import decode_messages, encode_readings, valid_readings
from roadcast.sources.feed import from_kafka_records, to_kafka_records
from tests.support import assert_rows_equal, at, make_df, rows

VALID_PAYLOADS = {
    '{"monitor_id":"0013","speed":"043"}': ("0013", 43),
    '{"monitor_id":"0001","speed":"000"}': ("0001", 0),
    '{"monitor_id":"1","speed":"057","lane":"2","corrupt":"yes"}': ("1", 57),
    ' {\n"speed" : 52 , "monitor_id" : 104 } ': ("104", 52),
    '{"monitor_id":"\\u0030 ","speed":"+52"}': ("0 ", 52),
    '{"monitor_id":1.50e0,"speed":-0,"note":"\\"monitor_id\\":7"}': ("1.50e0", 0),
    '{"monitor_id":"","speed":"-2147483648"}': ("", -(2**31)),
    '{"monitor_id":"1","speed":"0000000000002147483647"}': ("1", 2**31 - 1),
    '{"unit":{"speed":"9600"},"monitor_id":"1","speed":"5"}': ("1", 5),
}
INVALID_QUOTED_SPEEDS = ['""', '" 43"', '"43\\n"', '"43.5"', '"2147483648"', '"٤"']
INVALID_PAYLOADS = {
    "malformed": [
        None,
        "",
        "oops",
        "null",
        "5",
        '{"monitor_id":"1","speed":"5"',
        '{"monitor_id":"1","speed":"5"} trailing',
        '{"monitor_id":"1","speed":"5"}]',
        '{"monitor_id":"1","speed":"5"},{}',
        '{"monitor_id":"1","speed":"5"}{}',
        '[{"monitor_id":"1","speed":"5"}]',
        "{'monitor_id':'1','speed':'5'}",
        '{"monitor_id":"1","speed":052}',
        '{"monitor_id":01,"speed":52}',
        '{"monitor_id":"1","speed":NaN}',
    ],
    "no_monitor": ["{}", '{"MONITOR_ID":"1","speed":"5"}', '{"monitor_id":null}'],
    "no_speed": [
        '{"monitor_id":"1"}',
        '{"monitor_id":"1","unit":{"speed":"5"},"speed":null}',
    ],
    "bad_speed": [
        f'{{"monitor_id":"1","speed":{speed}}}'
        for speed in [*INVALID_QUOTED_SPEEDS, "43.0", "1e2", "true"]
    ],
}


def test_decoding_assigns_first_matching_status(spark):
    expected = [
        (payload, "ok", *reading) for payload, reading in VALID_PAYLOADS.items()
    ]
    expected += [
        (payload, status, None, None)
        for status in INVALID_PAYLOADS
        for payload in INVALID_PAYLOADS[status]
    ]
    messages_df = make_df(spark, "payload STRING", [row[:1] for row in expected])
    assert_rows_equal(decode_messages(messages_df), expected)


def test_strict_decoding_raises_on_single_malformed_message(spark):
    valid_rows = [(payload,) for payload in VALID_PAYLOADS]
    decoded_df = decode_messages(
        make_df(spark, "payload STRING", valid_rows), strict=True
    )
    assert len(rows(decoded_df)) == len(valid_rows)
    with pytest.raises(SparkRuntimeException, match="malformed: oops"):
        decode_messages(
            make_df(spark, "payload STRING", [*valid_rows, ("oops",)]), strict=True
        ).collect()


def test_encoding_zero_pads_without_truncating(spark):
    cases = {
        ("13", 43): '{"monitor_id":"0013","speed":"043"}',
        ("12345", 65535): '{"monitor_id":"12345","speed":"65535"}',
        ("", -1): '{"monitor_id":"","speed":"-001"}',
        ("1 ", -100): '{"monitor_id":"1 ","speed":"-100"}',
        ('é"', 0): '{"monitor_id":"é\\"","speed":"000"}',
    }
    readings_df = make_df(spark, schemas.READINGS, [*cases, (None, 1), ("1", None)])
    assert_rows_equal(
        encode_readings(readings_df), [(payload, None) for payload in cases.values()]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(min_size=4), st.integers(-(2**31), 2**31 - 1)), min_size=30
    )
)
def test_encode_decode_round_trip(spark, readings):
    messages_df = encode_readings(make_df(spark, schemas.READINGS, readings))
    assert_rows_equal(
        valid_readings(messages_df).select("monitor_id", "speed"), readings
    )


def test_kafka_record_round_trip_preserves_event_time(spark):
    messages = [("timed", at("2025-03-12 23:59:59.000001")), ("untimed", None)]
    broker_time = at("2025-03-13 00:00:05")
    produced_df = to_kafka_records(
        make_df(spark, "payload STRING, ts TIMESTAMP", messages)
    )
    external_df = make_df(spark, "value BINARY", [(b"foreign",)])
    consumed_df = produced_df.unionByName(
        external_df, allowMissingColumns=True
    ).selectExpr(
        "*", "2 AS partition", "5L AS offset", f"timestamp '{broker_time}' AS timestamp"
    )
    assert_rows_equal(
        from_kafka_records(consumed_df).drop("arrived_at"),
        [
            (2 * 2**48 + 5, *message)
            for message in [*messages, ("foreign", broker_time)]
        ],
    )
    arrivals_df = from_kafka_records(consumed_df, arrival="broker").select("arrived_at")
    assert_rows_equal(arrivals_df, [(broker_time,)] * 3)
