"""Test JSON message encoding and decoding on synthetic payloads, many deliberately corrupted."""

import json
import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructType

from delaylab.functions.json_codec import json_decode, json_encode
from delaylab.operators.messages import decode_documents, recover_reports
from delaylab.schemas import DOCUMENT_MESSAGE_SCHEMA
from tests.comparing import assert_same_rows
from tests.made_up import MAX_INT, frame, make_message, payload, report

_TEXTS = st.none() | st.text(max_size=8)
_NUMBERS = st.none() | st.integers(-MAX_INT - 1, MAX_INT)
_REPORTS = st.builds(
    report, airport=_TEXTS, name=_TEXTS, carriers=_TEXTS, flights=_NUMBERS
)


class RawJsonNumber(str):
    """A JSON number that preserves its original text representation."""

    def as_int(self) -> int | None:
        is_integer = self.removeprefix("-").isdigit()
        return (
            int(self) if is_integer and -MAX_INT - 1 <= int(self) <= MAX_INT else None
        )


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return value if isinstance(value, RawJsonNumber) else json.dumps(value)


def parse_json_object(body: bytes) -> dict | None:
    try:
        parsed = json.loads(
            body.decode(), parse_float=RawJsonNumber, parse_int=RawJsonNumber
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_in_python(body: bytes) -> list:
    parsed = parse_json_object(body) or {}
    document = []
    for field in DOCUMENT_MESSAGE_SCHEMA:
        value = parsed.get(field.name)
        if field.dataType != StringType():
            value = value.as_int() if isinstance(value, RawJsonNumber) else None
        elif value is not None and not isinstance(value, str):
            value = compact(value)
        document.append(value)
    return document


def assert_decoded_like_python(spark, bodies):
    messages = frame(
        spark,
        "topic_messages",
        [make_message(i, body) for i, body in enumerate(bodies)],
    )
    for message_id, *document in decode_documents(
        messages, keep=["message_id"]
    ).collect():
        assert document == decode_in_python(bodies[message_id]), bodies[message_id]
    recovered = recover_reports(
        messages, DOCUMENT_MESSAGE_SCHEMA, keep=["payload"]
    ).select("payload")
    assert_same_rows(
        recovered, [(body,) for body in bodies if parse_json_object(body) is not None]
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(_REPORTS, min_size=30, max_size=40))
def test_reports_round_trip_through_json(spark, rows):
    reports = frame(spark, "delay_stats", rows)
    decoded = json_decode(json_encode(reports), reports.schema)
    assert_same_rows(decoded, [row.values() for row in rows])


def test_encoded_json_is_compact_and_omits_nulls(spark):
    reports = frame(
        spark, "delay_stats", [report(airport=None, name='É "x"\\\n', label="")]
    )
    encoded = json_encode(reports.select(reports.columns[:5]), keep=["record_id"])
    expected_json = r'{"airport_name":"É \"x\"\\\n","time_label":"","time_month":1}'
    assert_same_rows(encoded, [(1, expected_json)])


def test_numbers_in_string_columns_are_preserved_verbatim(spark):
    values = [
        "2020.10",
        "1e400",
        "-1E+400",
        "1e2",
        "-0",
        "-0.0",
        "0.12345678901234567890123",
    ]
    values += ["-9999999.50", "-123456789012.50", "9" * 40]
    values += ["[1.10,-2e-400,3]", r'{"a":1.50,"b":"x\":2.50,","7.0":[":",1.0e0]}']
    template = (
        '{"Airport_Name":"1.50, ","Time_Label": %s ,"Statistics_Flights_Total":7}'
    )
    rows = [
        make_message(i, (template % value).encode()) for i, value in enumerate(values)
    ]
    messages = frame(spark, "topic_messages", rows)
    for decode in (decode_documents, recover_reports):
        decoded = decode(messages, DOCUMENT_MESSAGE_SCHEMA)
        actual_df = decoded.select(
            "airport_name", "time_label", "statistics_flights_total"
        )
        assert_same_rows(actual_df, [("1.50, ", value, 7) for value in values])


def test_double_column_is_parsed_alongside_number_in_string_column(spark):
    messages = frame(
        spark, "topic_messages", [make_message(1, b'{"label":1.10,"share":1.10}')]
    )
    schema = StructType.fromDDL("label string, share double")
    assert_same_rows(json_decode(messages, schema, "payload"), [("1.10", 1.1)])


def test_truncated_payloads_are_treated_as_malformed(spark):
    bodies = [payload(name='É "x"'), payload(flights="many", minutes={"a": [1]})]
    assert_decoded_like_python(
        spark, [body[:n] for body in bodies for n in range(len(body) + 1)]
    )


def test_fuzzed_payloads_match_python_decoder(spark):
    rng = random.Random(11)
    valid_bodies = [
        payload(),
        payload(flights="7", label=202001),
        payload(minutes=[1, {"a": "b"}]),
    ]
    mutations = [
        b"",
        b"\xff",
        b"null",
        b"\\u",
        *(bytes([byte]) for byte in b'"\\{}[],:.-0e \t\x00'),
    ]
    bodies = []
    for _ in range(6000):
        body = rng.choice(valid_bodies)
        offset = rng.randrange(len(body) + 1)
        bodies.append(
            body[:offset] + rng.choice(mutations) + body[offset + rng.randrange(2) :]
        )
    assert_decoded_like_python(spark, bodies)


def test_objects_with_leading_or_trailing_tokens_are_rejected(spark):
    tokens = [
        b",",
        b"null",
        b"]",
        b"}",
        b"{}",
        b',"x":[1',
        b'],"items":[',
        b'{"frame mark":"0"}',
    ]
    sequences = [
        b"".join(seq) for size in range(5) for seq in product(tokens, repeat=size)
    ]
    bodies = [
        body
        for seq in sequences
        for body in (payload() + seq, seq + payload(flights="7"))
    ]
    assert_decoded_like_python(spark, bodies)
