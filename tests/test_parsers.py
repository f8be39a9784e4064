"""Tests for parsing logger lines and gateway messages. All records, including corrupt ones, are synthetic."""

import json
from datetime import datetime

from plantspark.jobs.ingest import ingest_logger_lines, ingest_messages
from plantspark.sources.feeds import LOGGER_LINES, MESSAGES, SENSOR
from plantspark.sources.logger_lines import parse_logger_lines
from plantspark.sources.messages import PAYLOAD_FIELDS, parse_messages
from plantspark.streaming import MessageIngest
from tests.tables import at, make_feed_df, rows

MALFORMED = "malformed"

DEFAULT_FIELDS = dict(
    zip(SENSOR.columns, "2026-01-05 08:00:00,A,Idle,1,2,3,4,5,false".split(","))
)


def make_logger_line(**overrides):
    return ",".join((DEFAULT_FIELDS | overrides).values())


def make_logger_lines_df(spark, raw_lines):
    return make_feed_df(
        spark,
        LOGGER_LINES,
        [{"file_name": "f", "raw_text": text} for text in raw_lines],
    )


def make_messages_df(spark, payloads):
    records = [
        {"message_seq": n, "received_at": at(0), "topic": "t", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return make_feed_df(spark, MESSAGES, records)


def collect_parsed_values(parsed, order, names, fields):
    """Return each record's named field or MALFORMED, asserting that all `fields` of malformed records are null."""
    records = parsed.orderBy(order).collect()
    assert all(
        row[field] is None for row in records if row.malformed for field in fields
    )
    return [
        MALFORMED if row.malformed else row[name]
        for row, name in zip(records, names, strict=True)
    ]


def test_parses_logger_fields(spark):
    cases = [
        (
            "timestamp",
            " 2026-01-05T08:00:00.1234569 ",
            datetime(2026, 1, 5, 8, 0, 0, 123456),
        ),
        ("timestamp", "N/A", None),
        ("timestamp", "2026-02-29 08:00:00", MALFORMED),
        ("timestamp", "2026-01-05 24:00:00", MALFORMED),
        ("timestamp", "2026-01-05 23:59:60", MALFORMED),
        ("timestamp", "2026-01-05", MALFORMED),
        ("timestamp", "2026-01-05 08:00:00Z", MALFORMED),
        ("line_id", " A ", " A "),
        ("line_id", '""', None),
        ("line_id", "NULL", "NULL"),
        ("line_id", '5" pipe', '5" pipe'),
        ("machine_state", '"Idle, ""slow"""', 'Idle, "slow"'),
        ("machine_state", '"' + '""x' * 20_000 + '"', '"x' * 20_000),
        ("machine_state", '"Idle', MALFORMED),
        ("power_kw", " -.5E+1 ", -5),
        ("power_kw", '"7."', 7),
        ("power_kw", "NaN", None),
        ("power_kw", "Infinity", MALFORMED),
        ("power_kw", "1d", MALFORMED),
        ("power_kw", "1,2", MALFORMED),
        ("power_kw", "1," * 30_000, MALFORMED),
        ("is_anomaly_flag", " tRUE ", True),
        ("is_anomaly_flag", "", None),
        ("is_anomaly_flag", "yes", MALFORMED),
    ]
    parsed = parse_logger_lines(
        make_logger_lines_df(
            spark, [make_logger_line(**{name: text}) for name, text, _ in cases]
        )
    )
    names, _, expected = zip(*cases)
    assert collect_parsed_values(parsed, "ingest_seq", names, SENSOR.columns) == list(
        expected
    )


def test_skips_blank_lines_and_headers_and_quarantines_malformed_lines(spark, layer):
    raw_lines = [
        None,
        "",
        " \t",
        ",".join(DEFAULT_FIELDS),
        '"timestamp"',
        "timestamps",
        make_logger_line(),
        make_logger_line(),
    ]
    ingest_logger_lines(make_logger_lines_df(spark, raw_lines), layer)
    assert rows(layer.read("logger_readings").select("ingest_seq", "file_name")) == [
        (6, "f"),
        (7, "f"),
    ]
    assert rows(layer.read("logger_readings_quarantine")) == [(5, "f", "timestamps")]


def test_parses_message_fields(sessions):
    eight_am = datetime(2026, 1, 5, 8)
    cases = [
        ("timestamp", "2026-01-05 08:00:00", eight_am),
        ("timestamp", "2026-01-05T13:30:00+05:30", eight_am),
        ("timestamp", "2026-01-05T07:30:00-00:30", eight_am),
        ("timestamp", "2026-01-05T08:00:00.0000019Z", eight_am.replace(microsecond=1)),
        ("timestamp", "2026-03-08T02:30:00", datetime(2026, 3, 8, 2, 30)),
        ("timestamp", 1767600000001, eight_am.replace(microsecond=1000)),
        ("timestamp", -1, datetime(1969, 12, 31, 23, 59, 59, 999000)),
        ("timestamp", None, None),
        ("timestamp", "1767600000000", MALFORMED),
        ("timestamp", 1767600000000.0, MALFORMED),
        ("timestamp", 2**62, MALFORMED),
        ("timestamp", "2026-13-01T00:00:00Z", MALFORMED),
        ("timestamp", "", MALFORMED),
        ("line_id", ' "Öl"\n', ' "Öl"\n'),
        ("line_id", "", ""),
        ("line_id", 7, MALFORMED),
        ("line_id", ["A"], MALFORMED),
        ("power_kw", 7, 7),
        ("power_kw", 0.1 + 0.2, 0.1 + 0.2),
        ("power_kw", 1e300, 1e300),
        ("power_kw", "7", MALFORMED),
        ("power_kw", True, MALFORMED),
        ("power_kw", float("nan"), MALFORMED),
    ]
    payloads = [json.dumps({name: value}) for name, value, _ in cases]
    parsed = parse_messages(make_messages_df(sessions["blocks"], payloads))
    names, _, expected = zip(*cases)
    assert collect_parsed_values(parsed, "message_seq", names, PAYLOAD_FIELDS) == list(
        expected
    )


def test_payload_must_be_a_single_json_object(spark):
    valid = '{"line_id": "A"}'
    cases = {
        f" {valid}\n": "A",
        '{"extra": {"line_id": 5}, "line_id": "A"}': "A",
        '{"Line_ID": "A"}': None,
        "{}": None,
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                f"[{valid}]",
                valid[:-1],
                valid * 2,
                f"{valid},{valid}",
                valid + "]",
                valid + "x",
            ],
            MALFORMED,
        ),
        "{'line_id': 'A'}": MALFORMED,
    }
    parsed = parse_messages(make_messages_df(spark, cases))
    assert collect_parsed_values(
        parsed, "message_seq", ["line_id"] * len(cases), PAYLOAD_FIELDS
    ) == list(cases.values())


def test_unknown_fields_are_ignored_regardless_of_value(spark, layer, tmp_path):
    digits = "7" * 1200
    cases = {
        '{"line_id": "A", "power_kw": 1, "x": 1, "x": 2}': "A",
        '{"line_id": "A", "meta": {"k": 1, "k": 2}, "_corrupt_record": "x"}': "A",
        f'{{"x": {digits}, "y": -0.{digits}, "line_id": "\\"{digits}"}}': f'"{digits}',
        '{"line_id": "A", "line_id": "B"}': "B",
        '{"line_id": {"k": 1, "k": 2}}': MALFORMED,
        '{"line_id": "A", "x": [1, }': MALFORMED,
    }
    messages = make_messages_df(spark, cases)
    assert collect_parsed_values(
        parse_messages(messages),
        "message_seq",
        ["line_id"] * len(cases),
        PAYLOAD_FIELDS,
    ) == list(cases.values())
    streamed = MessageIngest(layer).replay(str(tmp_path / "inbox"), [messages])
    assert (
        rows(streamed.select("message_seq", "line_id"))
        == list(enumerate(cases.values()))[:4]
    )


def test_redelivered_messages_are_deduplicated_in_readings_and_quarantine(spark, layer):
    messages = make_messages_df(spark, ["{}", "{"])
    ingest_messages(messages.union(messages), layer)
    assert rows(layer.read("gateway_readings").select("message_seq")) == [(0,)]
    assert rows(layer.read("gateway_readings_quarantine")) == [(1, at(0), "t", "{")]
