"""Tests for watch message validation. Rejected cases use synthetic, deliberately invalid data."""

from datetime import date

import pytest

from tests.samples import ABSENT, NOW, SENT_AT, make_log_df, watch_message
from tests.support import collect_tuples, utc
from viewlake.messages.checks import filter_rejected
from viewlake.messages.watch import validate_watch_messages, parse_watch_events

DEFAULT_ROW = {
    "event_type": "watch.started",
    "video_id": "v1",
    "user_id": "u1",
    "session_id": "s1",
    "bytes_read": 0,
    "event_ts": SENT_AT,
    "ingested_at": NOW,
    "event_day": date(2024, 1, 15),
}

ACCEPTED_CASES = [
    (watch_message(), {}),
    (watch_message(type="WATCH_COMPLETED"), {"event_type": "WATCH_COMPLETED"}),
    (watch_message(type=" anything "), {"event_type": " anything "}),
    (
        watch_message(type=ABSENT, session_id=ABSENT),
        {"event_type": "", "session_id": ""},
    ),
    (
        watch_message(type=None, session_id=None),
        {"event_type": None, "session_id": None},
    ),
    (watch_message(user_id=" ", video_id="0"), {"user_id": " ", "video_id": "0"}),
    (watch_message(user_id='é😀"\\\n'), {"user_id": 'é😀"\\\n'}),
    (watch_message(bytes_read=ABSENT), {"bytes_read": 0}),
    (watch_message(bytes_read=None), {"bytes_read": None}),
    (watch_message(bytes_read=1.9), {"bytes_read": 1}),
    (watch_message(bytes_read=-1.9), {"bytes_read": -1}),
    (watch_message(bytes_read=1e17), {"bytes_read": 10**17}),
    (watch_message(bytes_read=2**63 - 1), {"bytes_read": 2**63 - 1}),
    (watch_message(bytes_read=-(2**63)), {"bytes_read": -(2**63)}),
    (watch_message(device={"any": ["thing"]}, User_Id=7), {}),
    (
        watch_message().replace(b'"u1"', b'"first", "user_id": "last"'),
        {"user_id": "last"},
    ),
    (
        watch_message()
        .replace(b'"user_id"', b'"user\\u005fid"')
        .replace(b", ", b",\n\t"),
        {},
    ),
    (watch_message(timestamp=ABSENT), {"event_ts": NOW, "event_day": NOW.date()}),
    (watch_message(timestamp="2024-01-15T10:30Z"), {}),
    (watch_message(timestamp="2024-01-15 10:30:00"), {}),
    (watch_message(timestamp="2024-01-15T16:00+05:30"), {}),
    (watch_message(timestamp="2024-01-16T09:30:00+23:00"), {}),
    (watch_message(timestamp="2024-01-15T10:00-00:30"), {}),
    (watch_message(timestamp="2024-01-15T10:30:00.000000999Z"), {}),
    (watch_message(timestamp="2024-01-15"), {"event_ts": utc("2024-01-15")}),
    (
        watch_message(timestamp="2024-01-15T23:30:00-05:00"),
        {"event_ts": utc("2024-01-16T04:30"), "event_day": date(2024, 1, 16)},
    ),
    (
        watch_message(timestamp="1969-12-31T23:59:59.5Z"),
        {"event_ts": utc("1969-12-31T23:59:59.5"), "event_day": date(1969, 12, 31)},
    ),
]

INVALID_TIMESTAMPS = [
    None,
    "",
    1705314600,
    "2024",
    "10:30:00",
    "2024-1-5",
    " 2024-01-15",
    "2024-01-15Z",
]
INVALID_TIMESTAMPS += [
    "2023-02-29T00:00:00Z",
    "2024-01-15T24:00:00Z",
    "2024-01-15T10:30:60Z",
]
INVALID_TIMESTAMPS += [
    "0000-01-01T00:00:00Z",
    "2024-01-15T10:30:00+24:00",
    "2024-01-15T10:30:00Z\n",
]

REJECTED_CASES = [
    *(
        (value, "malformed")
        for value in (None, b"", b"not-json", b"[]", b"null", b'"text"')
    ),
    (watch_message()[:-1], "malformed"),
    (watch_message().replace(b'"', b"'"), "malformed"),
    (watch_message().replace(b"u1", b"u\xff"), "malformed"),
    (watch_message().replace(b"u1", b"u\n"), "malformed"),
    (watch_message().replace(b": 0", b": 007"), "malformed"),
    *(
        (watch_message(version=value), "bad_version")
        for value in (ABSENT, None, 1.0, "1.1", "1.0 ")
    ),
    *((watch_message(payload=value), "bad_payload") for value in (None, [], "{}", 5)),
    (watch_message(payload=ABSENT), "missing_key"),
    (watch_message(video_id=""), "missing_key"),
    *(
        (watch_message(user_id=value), "missing_key")
        for value in (ABSENT, None, 0, 0.0, False, [], {})
    ),
    *(
        (watch_message(timestamp=value), "bad_timestamp")
        for value in INVALID_TIMESTAMPS
    ),
    *(
        (watch_message(**{key: 5}), "bad_type")
        for key in ("type", "video_id", "user_id", "session_id")
    ),
    *(
        (watch_message(bytes_read=value), "bad_type")
        for value in ("12", True, 2**63, 1e30, [1])
    ),
    (watch_message(version="2.0", payload=None), "bad_version"),
    (watch_message(user_id="", timestamp="soon"), "missing_key"),
    (watch_message(timestamp="soon", bytes_read="12"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    messages = [value for value, _ in ACCEPTED_CASES + REJECTED_CASES]
    rows = (
        validate_watch_messages(make_log_df(spark, messages), NOW).toArrow().to_pylist()
    )
    return {messages[row["log_offset"]]: row for row in rows}


@pytest.mark.parametrize(("value", "differences"), ACCEPTED_CASES)
def test_accepted_message_parses_to_event_row(outcomes, value, differences):
    assert outcomes[value]["reason"] is None
    assert {
        name: outcomes[value][name] for name in DEFAULT_ROW
    } == DEFAULT_ROW | differences


@pytest.mark.parametrize(("value", "reason"), REJECTED_CASES)
def test_rejected_message_preserves_raw_bytes_and_reports_first_failure(
    outcomes, value, reason
):
    assert (outcomes[value]["reason"], outcomes[value]["msg_value"]) == (reason, value)


def test_parsing_does_not_deduplicate_messages(spark):
    assert (
        parse_watch_events(make_log_df(spark, [watch_message()] * 100)).count() == 100
    )


def test_accepts_configured_versions_and_optional_keys(spark):
    messages = [
        watch_message(),
        watch_message(version="1.1", device="tv"),
        watch_message(version="1.1", device=3),
    ]
    messages_df = make_log_df(spark, [*messages, watch_message(version="2.0")])
    validated_df = validate_watch_messages(messages_df, NOW, ["1.0", "1.1"], ["device"])
    assert collect_tuples(validated_df, "log_offset", "device") == [
        (0, None),
        (1, "tv"),
        (2, None),
        (3, None),
    ]
    assert collect_tuples(filter_rejected(validated_df), "log_offset", "reason") == [
        (3, "bad_version")
    ]


def test_rejects_timezone_naive_processing_time(spark):
    with pytest.raises(ValueError, match="time zone"):
        parse_watch_events(make_log_df(spark, []), NOW.replace(tzinfo=None))
