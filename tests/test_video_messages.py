"""Tests for video message validation. Rejected cases use synthetic, deliberately invalid data."""

import pytest

from tests.samples import ABSENT, make_log_df, video_message
from viewlake.messages.video import DOCUMENT_FIELDS, validate_video_messages

DEFAULT_CHANGE = {"op": "upsert", "video_id": "v1"} | dict(
    zip(
        DOCUMENT_FIELDS, ["T", "D", 60, 1000, "completed", "then", "later"], strict=True
    )
)
NULL_FIELDS = dict.fromkeys(DOCUMENT_FIELDS)

ACCEPTED_CASES = [
    *(
        (video_message(type=event_type), {})
        for event_type in ("video.created", "VIDEO_CREATED", "VIDEO_UPDATED")
    ),
    (video_message(), {}),
    (video_message(type="video.deleted"), {"op": "delete"} | NULL_FIELDS),
    (
        video_message(type="VIDEO_DELETED", title=["unchecked"]),
        {"op": "delete"} | NULL_FIELDS,
    ),
    (video_message(version=ABSENT, timestamp="soon", tags=["dropped"]), {}),
    (
        video_message(payload={"id": "v1"}),
        NULL_FIELDS | {"title": "", "description": "", "upload_status": ""},
    ),
    (video_message(**NULL_FIELDS), NULL_FIELDS),
    (video_message(id=5, title=True), {"video_id": "5", "title": "true"}),
    (video_message(id=2**64), {"video_id": str(2**64)}),
    (video_message(title='Привет 😀 "x"\r\n'), {"title": 'Привет 😀 "x"\r\n'}),
    (video_message(title="Привет, {a: b}"), {"title": "Привет, {a: b}"}),
    (video_message(duration_seconds="060", size_bytes=1000.9), {}),
]

REJECTED_CASES = [
    *((value, "malformed") for value in (None, b"invalid json", b"[]", b"\xff")),
    (video_message(payload=None), "bad_payload"),
    *((video_message(payload=value), "missing_key") for value in (ABSENT, {})),
    *(
        (video_message(id=value), "missing_key")
        for value in (None, "", 0, False, [], {})
    ),
    (video_message(id="", type="video.unknown"), "missing_key"),
    *(
        (video_message(type=event_type), "unknown_type")
        for event_type in (ABSENT, None, 1, "Video.Created")
    ),
    (video_message(type="video.unknown", id=[1]), "unknown_type"),
    (video_message(type="video.deleted", id=[1]), "bad_type"),
    *((video_message(title=value), "bad_type") for value in ([], {"a": 1})),
    *(
        (video_message(size_bytes=value), "bad_type")
        for value in ("", "-1", "1.5", " 1", True, 2**63)
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    messages = [value for value, _ in ACCEPTED_CASES + REJECTED_CASES]
    rows = validate_video_messages(make_log_df(spark, messages)).toArrow().to_pylist()
    return {messages[row["log_offset"]]: row for row in rows}


@pytest.mark.parametrize(("value", "differences"), ACCEPTED_CASES)
def test_accepted_message_parses_to_change_record(outcomes, value, differences):
    assert outcomes[value]["reason"] is None
    assert {
        name: outcomes[value][name] for name in DEFAULT_CHANGE
    } == DEFAULT_CHANGE | differences


@pytest.mark.parametrize(("value", "reason"), REJECTED_CASES)
def test_rejected_message_preserves_raw_bytes_and_reports_first_failure(
    outcomes, value, reason
):
    assert (outcomes[value]["reason"], outcomes[value]["msg_value"]) == (reason, value)
