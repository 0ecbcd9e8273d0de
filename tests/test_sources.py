"""Tests for reading inputs, ingesting files, and writing tables, submissions and run records."""

from pathlib import Path

import pandas as pd
import pytest

from riskweave.operators.cleaning import deduplicate_events
from riskweave.operators.encoding import EventEncoder
from riskweave.plans.logs import read_filtered_log
from riskweave.plans.preparation.cleaning import clean_operations, input_coverage_check
from riskweave.plans.preparation.encoding import encoded_events
from riskweave.plans.preparation.ingest import ingest_operation_csv
from riskweave.plans.profiling.values import log_exploration
from riskweave.sources.deliveries import LoadedLog, list_files, read_lines
from riskweave.sources.inputs import InputError, Inputs
from riskweave.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    run_sql,
    spark_settings,
    stopping_at,
    write_csv_inputs,
    write_tables,
)

VALID_LINE = "5,1,10:00:00" + ",1" * 17


def test_csv_inputs_match_parquet_inputs(spark, small_dir, tmp_path):
    file_names = {"transaction_train": "payments.csv", "tag_train": "tag_train.csv"}
    csv_inputs = Inputs(
        spark,
        write_csv_inputs(small_dir, tmp_path, file_names),
        {"transaction_train": "payments.csv"},
    )
    csv_inputs.validate(file_names)
    for table in file_names:
        parquet_df = Inputs(spark, small_dir).table(table)
        assert csv_inputs.table(table).dtypes == parquet_df.dtypes
        assert_same_rows(csv_inputs.table(table), parquet_df)


def test_deduplication_does_not_rescan_csv_log(spark, small_dir, tmp_path):
    csv_dir = write_csv_inputs(
        small_dir, tmp_path, {"transaction_train": "transaction_train.csv"}
    )
    csv_df, parquet_df = (
        read_filtered_log(spark, data_dir, "transaction_train")
        for data_dir in (csv_dir, small_dir)
    )
    assert "FileScan csv" not in physical_plan(deduplicate_events(csv_df))
    assert all("transaction_train.parquet" in path for path in parquet_df.inputFiles())
    assert_same_rows(deduplicate_events(csv_df), parquet_df.distinct())


def test_csv_cast_error_includes_column_name(spark, tmp_path):
    (tmp_path / "tag_train.csv").write_text("UID,Tag\n1,0\n2,1.5\n")
    with pytest.raises(Exception, match="column tag is not int: 1.5"):
        Inputs(spark, str(tmp_path)).labels().collect()


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        (
            {"tag_train": [{"uid": 4, "tag": 0}, {"uid": 4, "tag": 0}]},
            "tag_train: uid 4 is repeated",
        ),
        ({"tag_train": [{"uid": 4, "tag": 2}]}, "uid 4 has a tag other than 0 or 1"),
        ({"tag_train": [{"uid": 4}]}, "uid 4 has a tag other than 0 or 1"),
        (
            {"scoring_users": [{"uid": 8}, {"uid": 8}]},
            "scoring_users: uid 8 is repeated",
        ),
        ({"scoring_users": [{}]}, "a row has no uid"),
    ],
)
def test_coverage_check_rejects_invalid_account_tables(
    spark, tmp_path, tables, complaint
):
    with pytest.raises(InputError, match=complaint):
        input_coverage_check(spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("uid bigint", "missing column tag"),
        ("uid string, tag int", "column uid is string"),
    ],
)
def test_coverage_check_rejects_invalid_schema(spark, tmp_path, schema, complaint):
    data_dir = write_tables(tmp_path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(
        f"{data_dir}/tag_train.parquet"
    )
    with pytest.raises(InputError, match=complaint):
        input_coverage_check(spark, data_dir)


def test_coverage_check_rejects_type_mismatch_in_unused_csv_column(
    spark, small_dir, tmp_path
):
    data_dir = write_csv_inputs(
        small_dir, tmp_path, {name: f"{name}.csv" for name in TABLE_SCHEMAS}
    )
    csv_path = tmp_path / "transaction_test.csv"
    pd.read_csv(csv_path, dtype=str).assign(trans_amt="abc").to_csv(
        csv_path, index=False
    )
    with pytest.raises(
        InputError, match="transaction_test: column trans_amt is not bigint"
    ):
        input_coverage_check(spark, data_dir)


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {number}" * (number % 3) for number in range(500)],
        "short + [odd] 100%.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = read_lines(list_files(spark, str(tmp_path)), last_line_id=10)
    expected = [
        (name, number, text)
        for name, file_lines in files.items()
        for number, text in enumerate(file_lines, 1)
    ]
    assert_same_rows(
        lines, [(line_id, *line) for line_id, line in enumerate(expected, 11)]
    )


def test_files_are_ingested_exactly_once_after_interruption(
    spark, empty_dir, tmp_path, out_dir
):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()

    def ingest():
        return ingest_operation_csv(spark, empty_dir, out_dir, csv_dir=str(landing_dir))

    # The malformed lines are synthetic test data.
    (landing_dir / "operation_1.csv").write_text(
        f'header\n{VALID_LINE}\n"cut\n\nx{VALID_LINE}\n{VALID_LINE}\n'
    )
    assert ingest().count() == 2
    (landing_dir / "operation_2.csv").write_text(
        f"header\n{VALID_LINE.replace(',1,', ',,', 1)}\n"
    )
    with stopping_at("operation_files", 1):
        ingest()
    for _ in range(2):
        assert_same_rows(ingest().select("uid", "day"), [(5, 1), (5, 1), (5, None)])
    loaded_log = LoadedLog(spark, out_dir, "operation")
    assert loaded_log.accepted.read().select("line_id").distinct().count() == 3
    expected_rejections = [
        ("operation_1.csv", 3, "bad_shape"),
        ("operation_1.csv", 5, "bad_uid"),
    ]
    assert_same_rows(
        loaded_log.quarantine.read().drop("line_text"), expected_rejections
    )
    assert Path(out_dir, "operation", "batch=0", "day=1").is_dir()


def test_cleaning_rerun_overwrites_table_and_accepts_exclusions_dataframe(
    spark, awkward_dir, out_dir
):
    clean_operations(spark, awkward_dir, out_dir, excluded=[])
    excluded_df = spark.createDataFrame([(17520,)] * 2, "uid bigint")
    cleaned_df = clean_operations(spark, awkward_dir, out_dir, excluded_df)
    assert_matches_sql(cleaned_df, clean_operations, awkward_dir)
    assert Path(out_dir, "clean_operation", "split=test", "day=7").is_dir()


@pytest.mark.parametrize(("threshold", "shuffled"), [("10MB", False), ("2000", True)])
def test_only_categories_too_large_to_broadcast_are_shuffled(
    spark, small_dir, threshold, shuffled
):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        encoded_df = encoded_events(spark, small_dir)
        assert ("Exchange hashpartitioning" in physical_plan(encoded_df)) == shuffled
        assert "Exchange hashpartitioning" not in physical_plan(
            encoded_df.select("uid", "channel")
        )
        assert_matches_sql(encoded_df, encoded_events, small_dir)


def test_reloaded_encoder_produces_same_encoding(spark, awkward_dir, out_dir):
    encoded_events(spark, awkward_dir, out_dir)
    encoder = EventEncoder.load(spark, f"{out_dir}/transaction_encoder")
    transactions_df = Inputs(spark, awkward_dir).table("transaction_test")
    assert_matches_sql(encoder.transform(transactions_df), encoded_events, awkward_dir)


def test_log_exploration_writes_event_counts_per_account(spark, small_dir, out_dir):
    log_exploration(spark, small_dir, out_dir)
    activity_df = spark.read.parquet(f"{out_dir}/account_activity").where(
        "table_name = 'operation_test'"
    )
    _, expected = run_sql(
        small_dir, "SELECT uid, count(*) FROM operation_test GROUP BY uid"
    )
    assert_same_rows(activity_df.drop("table_name"), expected)
