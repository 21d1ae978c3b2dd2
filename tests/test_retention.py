"""Boundary tests for snapshot expiry and storage lifecycle rules, using synthetic metadata."""

from datetime import timedelta

import pytest

from tests.samples import NOW
from tests.support import collect_tuples
from viewlake.maintenance import object_store, snapshots
from viewlake.sources.datasets import SCHEMAS
from viewlake.sources.literals import create_local_dataframe

FIVE_DAYS_AGO = NOW - timedelta(days=5)
LONG_AGO = NOW - timedelta(days=400)


@pytest.fixture
def metadata(spark):
    table_rows = [
        ("ns.a", "ns", "a", [], [], None, 3),
        ("ns.b", "ns", "b", [], [], None, None),
    ]
    snapshot_rows = [
        (1, "ns.a", None, FIVE_DAYS_AGO - timedelta(microseconds=1), "append"),
        (2, "ns.a", 1, FIVE_DAYS_AGO, "append"),
        (3, "ns.a", None, LONG_AGO, "append"),
        (4, "ns.b", None, LONG_AGO, "append"),
        (5, "ns.unknown", None, LONG_AGO, "append"),
    ]
    snapshot_files = [
        (1, "of 1"),
        (1, "of 1 and 2"),
        (2, "of 1 and 2"),
        (3, "of 3"),
        (4, "of 4"),
    ]
    return snapshots.WarehouseMetadata(
        create_local_dataframe(spark, table_rows, SCHEMAS["catalog_tables"]),
        create_local_dataframe(spark, snapshot_rows, SCHEMAS["table_snapshots"]),
        create_local_dataframe(
            spark,
            [(*pair, None, 1, 1) for pair in snapshot_files],
            SCHEMAS["snapshot_files"],
        ),
    )


@pytest.mark.parametrize(
    ("table_ref", "expired_ids", "freed_paths"),
    [(None, [1, 4], ["of 1", "of 4"]), ("ns.b", [4], ["of 4"])],
)
def test_expiry_writes_remaining_metadata_and_freed_files(
    metadata, warehouse, table_ref, expired_ids, freed_paths
):
    expired_df = snapshots.run_snapshot_expiry(metadata, warehouse, NOW, table_ref)

    specs = [
        snapshots.REMAINING_SNAPSHOTS,
        snapshots.REMAINING_FILES,
        snapshots.FREED_FILES,
    ]
    remaining_snapshots_df, remaining_files_df, freed_df = (
        warehouse.table(spec.name).read() for spec in specs
    )
    assert collect_tuples(expired_df, "snapshot_id") == list(zip(expired_ids))
    assert collect_tuples(freed_df, "file_path") == list(zip(freed_paths))
    for after_df, before_df in [
        (remaining_snapshots_df, metadata.snapshots),
        (remaining_files_df, metadata.files),
    ]:
        assert collect_tuples(after_df) == [
            row for row in collect_tuples(before_df) if row[0] not in expired_ids
        ]

    remaining_metadata = snapshots.WarehouseMetadata(
        metadata.tables, remaining_snapshots_df, remaining_files_df
    )
    assert snapshots.find_expired_snapshots(
        remaining_metadata, NOW, table_ref
    ).isEmpty()


def test_lifecycle_thresholds_are_inclusive(spark):
    thresholds = object_store.LifecycleThresholds(
        infrequent_access=2, archive=4, abort_upload=1, expire_noncurrent=3
    )
    cases = [
        ("young", "version", 1, "keep"),
        ("cool", "version", 2, "to_infrequent"),
        ("cold", "version", 4, "to_archive"),
        ("begun", "upload", 0, "keep"),
        ("stalled", "upload", 1, "abort"),
        ("deleted", "version", 9, "expire"),
        ("deleted", "delete_marker", 3, "keep"),
        ("just deleted", "version", 9, "keep"),
        ("just deleted", "delete_marker", 2, "keep"),
    ]
    rows = [
        (str(version_id), path, kind, 10, None, NOW - timedelta(days=age_days))
        for version_id, (path, kind, age_days, _) in enumerate(cases)
    ]
    objects_df = create_local_dataframe(spark, rows, SCHEMAS["storage_objects"])

    plan_df = object_store.build_lifecycle_plan(objects_df, NOW.date(), thresholds)

    actions = [action for _, action in collect_tuples(plan_df, "version_id", "action")]
    assert actions == [action for *_, action in cases]
    expected_totals = [
        (name, actions.count(name), 10 * actions.count(name)) for name in set(actions)
    ]
    assert collect_tuples(object_store.summarize_lifecycle_plan(plan_df)) == sorted(
        expected_totals
    )
