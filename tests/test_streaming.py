"""Test that streaming jobs match batch results regardless of batching, late data or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from riskweave.plans.preparation.ingest import ingest_file_audit
from riskweave.sources import inputs as input_module
from riskweave.sources.deliveries import REJECTION_REASONS, LoadedLog
from riskweave.sources.schemas import TABLE_SCHEMAS
from riskweave.streaming.counters import stream_hourly_activity, stream_value_stats
from riskweave.streaming.events import stream_ingest_csv
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    stopping_at,
    write_tables,
)


def run_with_interruption(
    spark, job, source_dir, work_dir, streamed_tables, sink_table, after_commit
):
    """Feed the streamed tables in two random halves, interrupt the job in the second batch, then resume it."""
    tables = {name: read_rows(source_dir, name) for name in TABLE_SCHEMAS}
    for name in streamed_tables:
        random.Random(0).shuffle(tables[name])
    data_dir = write_tables(
        work_dir / "data",
        **tables | {name: tables[name][::2] for name in streamed_tables},
    )
    out_dir = str(work_dir / "out")
    job(spark, data_dir, out_dir)
    for name in streamed_tables:
        add_rows(work_dir / "data", name, tables[name][1::2])
    with stopping_at(sink_table, 1, after_commit):
        job(spark, data_dir, out_dir)
    return job(spark, data_dir, out_dir)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(input_module, "MAX_BYTES_PER_BATCH", 1)
    transactions = read_rows(awkward_dir, "transaction_test")
    for batch_rows in (transactions[:200], transactions[100:], transactions[:50]):
        add_rows(tmp_path, "transaction_test", batch_rows)
    assert_matches_sql(
        stream_value_stats(spark, str(tmp_path), out_dir),
        stream_value_stats,
        awkward_dir,
    )
    assert Path(out_dir, "live_value_stats", "batch=2").is_dir()


def test_running_stream_picks_up_new_files(spark, small_dir, tmp_path, out_dir):
    operations = read_rows(small_dir, "operation_test")
    add_rows(tmp_path, "operation_test", operations[:600])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            out_dir, "hourly_activity", f"batch={batch_id}", "_SUCCESS"
        ).exists():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_hourly_activity, spark, str(tmp_path), out_dir, every="1 second"
        )
        try:
            wait_for_batch(0)
            late_df = spark.createDataFrame(
                operations[400:], TABLE_SCHEMAS["operation_test"]
            )
            late_df.coalesce(1).write.mode("append").parquet(
                str(tmp_path / "operation_test.parquet")
            )
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), stream_hourly_activity, small_dir)


def test_stream_quarantines_invalid_lines_with_rejection_reason(
    spark, awkward_dir, out_dir
):
    stream_ingest_csv(spark, awkward_dir, out_dir)
    quarantine_df = LoadedLog(
        spark, f"{out_dir}/streamed_logs", "transaction"
    ).quarantine.read()
    audit = (
        ingest_file_audit(spark, awkward_dir)
        .where("file_name = 'transaction_1.csv'")
        .first()
    )
    assert_same_rows(
        quarantine_df.groupBy("reason").count(),
        [(reason, audit[f"n_{reason}"]) for reason in REJECTION_REASONS],
    )
