"""Test JSON decoding. The payloads are synthetic, and most are intentionally malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from postpulse.analytics.schema_drift import infer_lake_schema
from postpulse.operators.payloads import decode_json, encode_json
from postpulse.schemas import LAKE_RECORD, POST
from tests.build import BASE_ID, DAY, make_df, make_lake_record, post
from tests.compare import assert_rows

VALID_PAYLOAD = json.dumps(
    post(BASE_ID + 1, 'a "b" \\ 😀', extra=[1, {"x": None}, 2.5e3])
)
EDIT_STRATEGY = st.tuples(
    st.integers(0, len(VALID_PAYLOAD)),
    st.integers(0, 3),
    st.text("{}[]\",:\\ \n'0.-aN", max_size=3),
)


def decode_payloads(spark, payloads, **options):
    df = make_df(spark, [(payload,) for payload in payloads], "payload BINARY")
    return [row.post for row in decode_json(df, **options).collect()]


def is_json_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_decoding_requires_single_complete_utf8_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b'"a"',
        b"5",
        b'[{"id": 1}]',
        b'{"id": 1} x',
        b'{"id": 1}{}',
    ]
    payloads += [
        b'{"id": 1},{}',
        b'{"id": 1}]}',
        b'{"id": 1},null]}',
        b"{'id': 1}",
        b'{"id": NaN}',
    ]
    payloads += [b'{"lang": "\xff"}', b'{"id": 1,}', b'{"id": 1},{}],"x":[1']
    assert decode_payloads(spark, payloads) == [None] * len(payloads)


def test_truncated_payloads_decode_to_null(spark):
    assert not any(
        decode_payloads(
            spark, [VALID_PAYLOAD[:end].encode() for end in range(len(VALID_PAYLOAD))]
        )
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(edits=st.lists(EDIT_STRATEGY, min_size=100))
def test_payload_validity_matches_standard_parser(spark, edits):
    texts = [
        VALID_PAYLOAD[:pos] + inserted + VALID_PAYLOAD[pos + num_deleted :]
        for pos, num_deleted, inserted in edits
    ]
    valid_flags = [
        decoded is not None
        for decoded in decode_payloads(spark, [text.encode() for text in texts])
    ]
    assert dict(zip(texts, valid_flags)) == {
        text: is_json_object(text) for text in texts
    }


def test_wrong_field_type_or_name_does_not_affect_other_fields(spark):
    (decoded,) = decode_payloads(
        spark, [b' {"id": "x", "user": 5, "LANG": "en", "full_text": "a"}\n']
    )
    assert (decoded.id, decoded.user, decoded.lang, decoded.full_text) == (
        None,
        None,
        None,
        "a",
    )


def test_strict_decoding_raises_on_malformed_payload(spark):
    with pytest.raises(PySparkException, match="not a JSON object"):
        decode_payloads(spark, [b"{}", b"{"], strict=True)


def test_json_round_trip_preserves_nulls_and_integer_precision(spark):
    df = make_df(spark, [post(BASE_ID + 1, 'a\n"😀"', user=None)], POST)
    encoded_df = df.select(encode_json(df.columns).alias("payload"))
    fields = json.loads(encoded_df.first().payload)
    assert list(fields) == df.columns and fields["id"] == BASE_ID + 1
    assert decode_json(encoded_df, POST).select("post.*").collect() == df.collect()


def test_schema_inference_counts_each_path_once_per_record(spark):
    payloads = ['{"a.b": 1, "a": {"b": 2}}', '{"a": 1, "a": {"b": [{"c": 1}]}}']
    payloads += ['{"A": null}', "{}", "["]
    records = [
        make_lake_record(n, payload, name="x") for n, payload in enumerate(payloads)
    ]
    assert_rows(
        infer_lake_schema(make_df(spark, records, LAKE_RECORD)),
        [
            (DAY, "a", "object", 2, 4),
            (DAY, "a.b", "number", 1, 4),
            (DAY, "a.b", "array", 1, 4),
            (DAY, "A", "null", 1, 4),
        ],
    )
