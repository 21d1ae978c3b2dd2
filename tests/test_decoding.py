"""Tests that message decoding matches Python's JSON parser, including on corrupted input."""

import json
from random import Random

from tests.samples import make_log_df, watch_message
from tests.support import collect_tuples
from viewlake.messages.decoding import with_json_fields

# Byte sequences spliced into synthetic messages to deliberately corrupt them.
FUZZ_FRAGMENTS = [
    b"",
    b'"',
    b"\\",
    b"\\n",
    b",",
    b":",
    b" ",
    b"}",
    b"{",
    b"0",
    b"9" * 18,
    b"-",
    b".5",
]
FUZZ_FRAGMENTS += [
    b"\n",
    b"\x00",
    b"\x7f",
    b"\xff",
    b"\xed\xa0\x80",
    "é😀\u2028".encode(),
]


def parse_in_python(message: bytes) -> tuple[bool, str | None]:
    """Return (is_malformed, user_id) for a message, where user_id is None unless it is a string."""
    try:
        envelope, _ = json.JSONDecoder().raw_decode(message.decode().lstrip(" \n"))
        user_id = envelope.get("payload", {}).get("user_id")
    except (ValueError, AttributeError):
        return True, None
    return False, user_id if isinstance(user_id, str) else None


def test_decoding_matches_python_parser_on_fuzzed_messages(spark):
    rng = Random(0)
    valid_message = watch_message(bytes_read=12)
    messages = []
    for _ in range(5000):
        original = rng.choice([valid_message, valid_message.replace(b" ", b"")])
        pos = rng.randrange(len(original))
        messages.append(
            original[:pos]
            + rng.choice(FUZZ_FRAGMENTS)
            + original[pos + rng.randrange(3) :]
        )

    decoded_df = with_json_fields(make_log_df(spark, messages), ["user_id"]).selectExpr(
        "log_offset", "is_malformed", "if(user_id_type = 'STRING', user_id_text, NULL)"
    )
    assert collect_tuples(decoded_df) == [
        (offset, *parse_in_python(message)) for offset, message in enumerate(messages)
    ]
