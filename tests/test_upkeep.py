"""Tests for incremental table updates with replayed, out-of-order and interrupted batches."""

import os
from unittest import mock

import pytest

from riskweave.operators.cleaning import exclude_accounts
from riskweave.operators.incremental import LabelStore, SharingStore
from riskweave.plans.preparation.upkeep import (
    REFRESHED_ATTRIBUTES,
    incremental_sharing_refresh,
    incremental_value_stats,
    label_upsert,
)
from riskweave.sources import files, versioned
from riskweave.sources.inputs import Inputs
from riskweave.sources.versioned import KeyedTable
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    stopping_at,
    write_tables,
)


def test_keyed_table_skips_batches_before_latest_snapshot(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 3)
    table = KeyedTable(spark, out_dir, "name string, n bigint", ["name"])
    assert table.read().isEmpty()
    for batch in range(5):
        table.accumulate(
            batch,
            spark.createDataFrame(
                [("always", 1), (f"once {batch}", 1)], table.history.schema
            ),
        )
    assert_same_rows(
        table.read(), [("always", 5), *[(f"once {batch}", 1) for batch in range(5)]]
    )
    assert_same_rows(
        table.read(before=2), [("always", 2), ("once 0", 1), ("once 1", 1)]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_keyed_table_rejects_skipped_batch(spark, out_dir):
    table = KeyedTable(spark, out_dir, "id bigint", ["id"])
    table.upsert(2, spark.range(1))
    with pytest.raises(ValueError, match="batch 1"):
        table.has_batch(1)


def test_value_stats_resume_from_first_uncommitted_batch(spark, awkward_dir, out_dir):
    with stopping_at("value_stats", 3):
        incremental_value_stats(spark, awkward_dir, out_dir)
    resumed_df = incremental_value_stats(spark, awkward_dir, out_dir)
    assert_matches_sql(resumed_df, incremental_value_stats, awkward_dir)
    assert set(
        incremental_value_stats(spark, awkward_dir, out_dir).inputFiles()
    ) == set(resumed_df.inputFiles())


def test_incremental_sharing_refresh_matches_full_rebuild(
    spark, small_dir, tmp_path, out_dir
):
    events = read_rows(small_dir, "operation_train")
    data_dir = write_tables(
        tmp_path / "data",
        operation_train=[row for row in events if (row["day"] or 0) <= 20],
    )
    assert_matches_sql(
        incremental_sharing_refresh(spark, data_dir, out_dir),
        incremental_sharing_refresh,
        data_dir,
    )
    add_rows(
        tmp_path / "data",
        "operation_train",
        [row for row in events if (row["day"] or 0) > 20],
    )
    for _ in range(2):
        assert_matches_sql(
            incremental_sharing_refresh(spark, data_dir, out_dir),
            incremental_sharing_refresh,
            data_dir,
        )

    rebuilt_store = SharingStore(spark, str(tmp_path / "rebuilt"), REFRESHED_ATTRIBUTES)
    events_df = exclude_accounts(
        Inputs(spark, small_dir).table("operation_train"), [17520]
    )
    rebuilt_store.refresh(0, events_df)
    assert_same_rows(
        SharingStore(spark, out_dir, REFRESHED_ATTRIBUTES).features.read(),
        rebuilt_store.features.read(),
    )
    rebuilt_store.refresh(1, events_df)
    assert rebuilt_store.changes(1).isEmpty()


def test_sharing_refresh_includes_late_rows_without_rereading_processed_files(
    spark, tmp_path, out_dir
):
    def append_event(uid, day):
        add_rows(
            tmp_path, "operation_train", [{"uid": uid, "day": day, "ip1": "shared"}]
        )

    def refresh_features():
        incremental_sharing_refresh(spark, str(tmp_path), out_dir)
        return SharingStore(spark, out_dir, REFRESHED_ATTRIBUTES).features.read()

    append_event(1, day=4)
    append_event(2, day=5)
    assert_same_rows(refresh_features(), [(1, "ip1", 1, 2), (2, "ip1", 1, 2)])
    # Corrupt the processed files so that rereading them fails, preserving their size and modification time.
    for path in (tmp_path / "operation_train.parquet").iterdir():
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    append_event(3, day=5)
    with stopping_at("sharing_features", 3):
        refresh_features()
    append_event(4, day=1)
    refreshed_df = refresh_features()
    assert_same_rows(refreshed_df, [(uid, "ip1", 1, 4) for uid in (1, 2, 3, 4)])
    assert set(refresh_features().inputFiles()) == set(refreshed_df.inputFiles())


def test_keyed_table_lists_batches_only_once(spark, out_dir, monkeypatch):
    monkeypatch.setattr(
        files,
        "finished_folders",
        listing_spy := mock.Mock(wraps=files.finished_folders),
    )
    table = KeyedTable(spark, out_dir, "id bigint", ["id"])
    for batch in range(3):
        table.upsert(table.next_batch(), spark.range(batch + 1))
    assert table.read().count() == 3 and listing_spy.call_count == 1


def test_label_upsert_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, out_dir
):
    inputs = Inputs(spark, awkward_dir)
    store = LabelStore(spark, out_dir)
    changes_df = inputs.table("tag_changes")
    store.initialise(inputs.labels())
    store.apply(changes_df.where("change_id > 20"))
    labels_before_interruption = store.labels.read().collect()
    with stopping_at("labels", 2):
        store.apply(changes_df.where("change_id < 30"))
    assert_same_rows(store.labels.read(), labels_before_interruption)

    for _ in range(2):
        assert_matches_sql(
            label_upsert(spark, awkward_dir, out_dir), label_upsert, awkward_dir
        )
    assert_same_rows(
        store.quarantine.read(), changes_df.where("tag IS NULL OR tag = 2").distinct()
    )
