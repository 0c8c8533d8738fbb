"""Fuzz tests comparing message decoding with a strict JSON parser on corrupted synthetic messages."""

import json
import math
import random

from tapwarden.sources.tables import local_table, read_table
from tapwarden.streaming.messages import decode_messages, get_rejected_messages

FEATURES = ["a", "Pkts/s"]
VALID_MESSAGE = r'{"a": 1.5, "x": {"a": [2]}, "Pkts/s": -30, "label_idx": 2, "label_name": "\u00e9 \"q\""}'
JSON_FRAGMENTS = [
    *"{}[]\",:\\ .-0e'\t",
    "",
    "null",
    "NaN",
    "e999",
    '"a": 7,',
    '"a": "7",',
    "}]}",
]


def make_corrupted_message(rng: random.Random) -> str:
    payload = VALID_MESSAGE
    for _ in range(rng.randint(1, 2)):
        offset = rng.randint(0, len(payload))
        payload = (
            payload[:offset]
            + rng.choice(JSON_FRAGMENTS)
            + payload[offset + rng.choice([0, 0, 1, 3]) :]
        )
    return payload


def expected(payload: str) -> tuple:
    try:
        fields = json.loads(payload, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return [None] * len(FEATURES), None, None, False

    def get_finite_number(name: str, *allowed_types: type):
        value = fields.get(name)
        return value if type(value) in allowed_types and math.isfinite(value) else None

    features = [get_finite_number(name, int, float) for name in FEATURES]
    return features, get_finite_number("label_idx", int), fields.get("label_name"), True


def test_decoding_corrupted_messages_matches_strict_json_parser(spark):
    rng = random.Random(11)
    payloads = {make_corrupted_message(rng) for _ in range(5000)}
    messages_df = local_table(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    decoded = {
        row.payload: row[1:] for row in decode_messages(messages_df, FEATURES).collect()
    }
    assert decoded == {payload: expected(payload) for payload in payloads}


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_dir, capsys):
    decoded_df = decode_messages(read_table(spark, odd_dir, "flow_messages"), FEATURES)
    get_rejected_messages(decoded_df, FEATURES).explain()
    assert capsys.readouterr().out.count('{"items":[') == 2
