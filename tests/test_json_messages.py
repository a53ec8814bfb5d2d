"""Tests for JSON message encoding and decoding. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.operators.json_messages import (
    decode_messages,
    encode_messages,
    prefilter_messages,
)
from tests.support import create_df

VALID_PAYLOADS = {
    b'{"a": "x", "b": ""}': ("x", ""),
    b' {"b":2009,\n"a":-7} \r\n': ("-7", "2009"),
    b'{"a": 123456789012345678901234567890}': ("123456789012345678901234567890", None),
    b'{"a": null, "A": "other case"}': (None, None),
    b'{"note": {"a": "nested", "list": [1, null]}, "b": " y "}': (None, " y "),
    b'{"\\u0061": "\\u00ce\\n\\"\\ud83d\\ude00"}': ('Î\n"\U0001f600', None),
    b'{"a": "<end>"}': ("<end>", None),
    b"{}": (None, None),
}
INVALID_PAYLOADS = [
    *(None, b"", b" ", b"ping", b"42", b"null", b'"text"', b"[]", b'[{"a": "x"}]'),
    *(b'{"a": "x"', b'{"a": "x", "b": ', b'{"a": "x",}', b"{'a': 'x'}", b'{a: "x"}'),
    *(
        b'{"a": "x"} trailing',
        b'{"a": "x"}{"a": "y"}',
        b'{"a": "x"},{"a": "y"}',
        b'{"a": "x"}]',
    ),
    *(
        b'{"a": "\xff"}',
        b'{"a": "\\q"}',
        b'{"a": "raw\ttab"}',
        b'{"a": NaN}',
        b'{"a": 012}',
    ),
    *(
        b'{"a": "x"},{"a": "<end>"}] junk',
        b'{"a": "x"},{"a": null}]',
        b'{"a": "x"},{"a": "',
    ),
]


def decode(spark, payloads):
    messages_df = create_df(spark, [(payload,) for payload in payloads], "value binary")
    return [
        tuple(row)
        for row in decode_messages(messages_df, ["a", "b"]).drop("value").collect()
    ]


def test_decodes_top_level_fields_as_strings(spark):
    assert decode(spark, VALID_PAYLOADS) == [
        (True, *fields) for fields in VALID_PAYLOADS.values()
    ]


def test_payload_must_be_single_valid_json_object(spark):
    assert decode(spark, INVALID_PAYLOADS) == [(False, None, None)] * len(
        INVALID_PAYLOADS
    )


def test_message_with_duplicate_key_is_readable(spark):
    ((readable, a, b),) = decode(spark, [b'{"a": "1", "a": "2", "b": "3"}'])
    assert readable and a in ("1", "2") and b == "3"


def test_prefilter_keeps_all_potential_matches(spark):
    matching = ['{"a": "Île", "b": 7}'.encode(), b'{"a": "\\u00cele", "b": "\\u0037"}']
    non_matching = [
        '{"a": "Île", "b": 8}'.encode(),
        b'{"a": "Isle", "b": 7}',
        b"\xff",
        None,
    ]
    messages_df = create_df(
        spark, [(payload,) for payload in matching + non_matching], "value binary"
    )

    assert decode(spark, matching) == [(True, "Île", "7")] * 2
    assert [
        row[0] for row in prefilter_messages(messages_df, ["Île", "7"]).collect()
    ] == matching
    assert prefilter_messages(messages_df, []).count() == 6


def test_encodes_values_as_strings_in_column_order(spark):
    df = create_df(spark, [("x", None, 5)], "z string, a string, n int")
    payload = json.loads(encode_messages(df).first()["value"])
    assert list(payload.items()) == [("z", "x"), ("a", ""), ("n", "5")]


@settings(max_examples=10, deadline=None, database=None)
@given(rows=st.lists(st.tuples(st.text(), st.text()), min_size=20, max_size=40))
def test_encode_decode_round_trip_preserves_arbitrary_text(spark, rows):
    payloads = [
        row[0]
        for row in encode_messages(
            create_df(spark, rows, "a string, b string")
        ).collect()
    ]
    assert [tuple(json.loads(payload).values()) for payload in payloads] == rows
    assert decode(spark, payloads) == [(True, *row) for row in rows]
