"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values are drawn from small pools, so ties, duplicates, nulls and hot keys are common. Malformed
messages are intentional.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.samples import ABSENT, video_message, watch_message
from tests.support import utc
from viewlake.storage.tables import (
    MAX_SNAPSHOT_AGE_PROPERTY,
    TARGET_FILE_BYTES_PROPERTY,
)

VIDEO_IDS = (
    ["hot"] * 7
    + [" hot", "HOT", "5", "é", "～", "😀", 'a"b']
    + [f"v{n}" for n in range(8)]
)
USER_IDS = ["guest"] * 8 + [" ", "", "ü", "u1 "] + [f"u{n}" for n in range(12)]
SESSION_IDS = ["s1", "s1", "s1", "s2", "s3", "", None]
EVENT_TYPES = [
    "watch.started",
    "WATCH_STARTED",
    "watch.completed",
    "WATCH_COMPLETED",
] * 3
EVENT_TYPES += ["watch.paused", "watch.started ", "", None]
BYTE_COUNTS = [0, 0, 7, 500, 5000, -3, 2**40, None]
TEXTS = [
    "vlaba",
    "Vlaba vlaba, ZORVATH!",
    'kelumi\n"zélomå"',
    "İ 42 fjemosk \\",
    "",
    None,
]
STATUSES = ["completed", "completed", "pending", "processing", "failed", "", None]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"{",
    b"[]",
    b"null",
    b"{}",
    b'{"a": "\xff"}',
    b"{'version': '1.0'}",
]
MISTYPED_VALUES = [
    ABSENT,
    None,
    "",
    0,
    5,
    True,
    False,
    [],
    ["x"],
    {},
    {"a": 1},
    "12",
    "1.1",
    2**63,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    snapshots = _generate_snapshot_rows(rng)
    return {
        "watch_log": _generate_log_rows(
            rng, "watch-events", [_random_watch_message(rng) for _ in range(500)]
        ),
        "video_log": _generate_log_rows(
            rng, "video-events", [_random_video_message(rng) for _ in range(250)]
        ),
        "watch_history": _history(rng),
        "video_index": _index(rng),
        "consumer_commits": _generate_commit_rows(rng),
        "catalog_tables": _generate_table_rows(rng, snapshots),
        "table_snapshots": snapshots,
        "snapshot_files": _generate_file_rows(rng),
        "storage_objects": _generate_object_rows(rng),
    }


def _random_boundary_timestamp(
    rng: Random, base_date: str, day_offsets: list[int]
) -> datetime:
    """Return a timestamp on, just before or just after a midnight, half-hour or four-hour boundary."""
    return utc(base_date) + timedelta(
        days=rng.choice(day_offsets),
        minutes=rng.choice([0, 0, 30, 60, 61, 240, 270, 720, 1410]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _generate_log_rows(rng: Random, topic: str, values: list[bytes]) -> list[tuple]:
    values = (
        values
        + MALFORMED_MESSAGES * 2
        + rng.choices(values, k=20)
        + values[:1] * (len(values) // 3)
    )
    rng.shuffle(values)
    next_offsets = {0: 2**33, 1: 2**33, 7: 0}
    rows = []
    for value in values:
        partition = rng.choice([0, 0, 1, 1, 7])
        arrival_ts = _random_boundary_timestamp(rng, "2024-01-24", [0, 1, 2])
        rows.append(
            (next_offsets[partition], partition, topic, None, value, arrival_ts)
        )
        next_offsets[partition] += rng.choice([1] * 12 + [2, 9])
    return rows


def _corrupt_fields(rng: Random, fields: dict[str, object]) -> dict[str, object]:
    if rng.random() < 0.25:
        fields[rng.choice([*fields, "payload"])] = rng.choice(MISTYPED_VALUES)
    return fields


def _random_watch_message(rng: Random) -> bytes:
    event_ts = (
        _random_boundary_timestamp(rng, "2024-01-24", [0, 1, 2] * 5 + [-19746])
        .replace(tzinfo=None)
        .isoformat()
    )
    fields = {
        "version": rng.choice(["1.0"] * 9 + ["1.1"]),
        "type": rng.choice(EVENT_TYPES),
        "timestamp": event_ts + rng.choice(["Z", "Z", "Z", "", "-05:00", "+00:30"]),
        "video_id": rng.choice(VIDEO_IDS),
        "user_id": rng.choice(USER_IDS[:14]),
        "session_id": rng.choice(SESSION_IDS),
        "bytes_read": rng.choice(BYTE_COUNTS + [1.5, -2.5]),
        "device": rng.choice([ABSENT] * 4 + ["tv", "", 3]),
    }
    return watch_message(**_corrupt_fields(rng, fields))


def _random_video_message(rng: Random) -> bytes:
    upsert_types = [
        "video.created",
        "VIDEO_CREATED",
        "video.updated",
        "VIDEO_UPDATED",
    ] * 2
    fields = {
        "type": rng.choice(
            upsert_types + ["video.deleted", "VIDEO_DELETED", "Video.Created"]
        ),
        "id": rng.choice(VIDEO_IDS[:-2] + [5, "new"]),
        "title": rng.choice(TEXTS),
        "description": rng.choice(TEXTS + [ABSENT]),
        "duration_seconds": rng.choice([None, 0, 239, "240", 1200.7]),
        "upload_status": rng.choice(STATUSES),
        "updated_at": _random_boundary_timestamp(rng, "2024-01-24", [0, 1]).isoformat(),
    }
    return video_message(**_corrupt_fields(rng, fields))


def _history(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        event_ts = _random_boundary_timestamp(
            rng, "2023-12-18", [0, 3, 7, 7, 8, 9, 18, 25, 31, -19709]
        )
        ingested_at = _random_boundary_timestamp(
            rng, "2024-01-01", [0, 1, 2, 3, 4, 5, 6, 8, 8, 8, 8, 9]
        )
        pools = (EVENT_TYPES, VIDEO_IDS, USER_IDS, SESSION_IDS, BYTE_COUNTS)
        rows.append((*map(rng.choice, pools), event_ts, ingested_at))
    redelivered_rows = [(*row[:-1], row[-1] + timedelta(hours=20)) for row in rows[:40]]
    return rows + redelivered_rows + rows[:1] * 300


def _index(rng: Random) -> list[tuple]:
    durations = [None, 0, -1, 239, 240, 1199, 1200]
    sizes = [None, 0, 1000, 1000]
    pools = (TEXTS, TEXTS, durations, sizes, STATUSES, ["then", None], ["junk", None])
    video_ids = sorted(set(VIDEO_IDS) - {" hot", "v1"}) + ["unwatched"]
    return [
        (video_id, *map(rng.choice, pools), utc("2024-01-17")) for video_id in video_ids
    ]


def _generate_commit_rows(rng: Random) -> list[tuple]:
    subscriptions = [
        ("history-writer", "watch-events"),
        ("index-writer", "video-events"),
    ]
    subscriptions += [
        ("audit-reader", "watch-events"),
        ("audit-reader", "retired-topic"),
    ]
    rows = [
        (
            *rng.choice(subscriptions),
            rng.choice([0, 0, 1, 3]),
            2**33 + rng.randrange(-5, 300),
            _random_boundary_timestamp(rng, "2024-01-30", [0]),
        )
        for _ in range(120)
    ]
    return rows + rows[:10]


def _generate_snapshot_rows(rng: Random) -> list[tuple]:
    """Generate snapshot lineages with branches, missing parents, a cross-table parent and two cycles."""
    parent_links = [
        (n, f"ns.t{n // 12}", n - rng.choice([1] * 5 + [2, 99])) for n in range(1, 60)
    ]
    parent_links += [(0, "ns.t0", None), (60, "ns.dropped", None), (61, "ns.t5", 61)]
    parent_links += [
        (62, "ns.t5", 63),
        (63, "ns.t5", 64),
        (64, "ns.t5", 62),
        (65, "ns.t5", 62),
    ]
    operations = ["append", "replace", None]
    return [
        (
            *link,
            _random_boundary_timestamp(rng, "2024-01-27", [-90, -1, 0, 1, 4]),
            rng.choice(operations),
        )
        for link in parent_links
    ]


def _generate_table_rows(rng: Random, snapshots: list[tuple]) -> list[tuple]:
    locations = [
        "s3://w/t",
        "s3://w/t2",
        "s3://w/t/inner",
        "s3://w/t2",
        "s3://w/é",
        "a",
        "b",
    ]
    columns = [
        (1, "ts", "timestamp", True),
        (1, "too", None, None),
        (2, None, "int", False),
        None,
    ]
    partition_fields = [(1, "day", "ts_day"), (9, "identity", None), None]
    keys = [MAX_SNAPSHOT_AGE_PROPERTY, TARGET_FILE_BYTES_PROPERTY, None]
    values = ["0", "150", "86400000", "5d", "1" * 16, "7\n", None]
    property_pool = [(key, value) for key in keys for value in values] + [None]
    rows = []
    for i, location in enumerate(locations):
        snapshot_ids = [
            snapshot[0] for snapshot in snapshots if snapshot[1] == f"ns.t{i}"
        ]
        schema_and_partition_spec = [
            rng.sample(pool, rng.randrange(4)) for pool in (columns, partition_fields)
        ]
        properties = rng.sample(property_pool, 4) if i else None
        current_snapshot_id = rng.choice(snapshot_ids or [None])
        rows.append(
            (
                f"ns.t{i}",
                "ns",
                location,
                *schema_and_partition_spec,
                properties,
                current_snapshot_id,
            )
        )
    return rows


def _path(rng: Random) -> str:
    prefix = rng.choice(["t", "t2", "t/inner", "t22", "é", "t/data"])
    return (
        f"s3://w/{prefix}/{rng.choice(['data'] * 5 + ['metadata'])}/{rng.randrange(9)}"
    )


def _generate_file_rows(rng: Random) -> list[tuple]:
    snapshot_path_pairs = sorted({(rng.randrange(70), _path(rng)) for _ in range(250)})
    pools = ([None, date(2024, 1, 1), date(2024, 1, 2)], [0, 10], [0, 100, 100, 2**28])
    return [(*pair, *map(rng.choice, pools)) for pair in snapshot_path_pairs]


def _generate_object_rows(rng: Random) -> list[tuple]:
    day_offsets = [
        0,
        -3,
        -6,
        -7,
        -29,
        -30,
        -89,
        -90,
        -334,
        -335,
        -364,
        -365,
        -400,
        -500,
    ]
    object_types = ["version"] * 4 + ["delete_marker", "upload"]
    storage_classes = ["STANDARD_IA", "GLACIER"]
    pools = (object_types, [None, 0, 100, 100], ["STANDARD", None, *storage_classes])
    return [
        (
            f"id{i}",
            _path(rng) if i % 3 else "s3://w/t/data/hot",
            *map(rng.choice, pools),
            _random_boundary_timestamp(rng, "2024-02-01", day_offsets).replace(
                microsecond=0
            ),
        )
        for i in range(150)
    ]
