"""Streaming jobs that ingest, clean or enrich events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from riskweave.concurrency import parallel_map
from riskweave.operators.reshape import union_with_source
from riskweave.operators.sharing import frequency_encode, value_stats
from riskweave.operators.usage import value_usage
from riskweave.plans.features.behaviour import ENCODED_ATTRIBUTES
from riskweave.plans.logs import read_cleaned_log
from riskweave.sources.deliveries import LoadedLog, parse_lines
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_NAMES, LOG_SCHEMAS
from riskweave.sources.versioned import AppendTable
from riskweave.streaming.arrivals import arriving_events, first_arrivals, run_stream
from riskweave.workspace import materialize, output_folder


def stream_ingest_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream CSV lines into one typed table per log, and return line and distinct day counts per log and account."""
    out_dir = output_folder(spark, out_dir)
    logs = {
        log_name: LoadedLog(spark, f"{out_dir}/streamed_logs", log_name)
        for log_name in LOG_NAMES
    }

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        parallel_map(
            spark,
            lambda name: logs[name].store(
                batch_id, materialize(parse_lines(lines_df, name), spark)
            ),
            logs,
        )

    run_stream(
        Inputs(spark, data_dir).stream("export_lines"),
        write_batch,
        out_dir,
        "ingest",
        every,
    )
    accepted_df = union_with_source(
        {
            log_name: log.accepted.read().select("uid", "day")
            for log_name, log in logs.items()
        },
        "log_name",
    )
    return accepted_df.groupBy("log_name", "uid").agg(
        count("*").alias("n_lines"), count_distinct("day").alias("n_days")
    )


def stream_clean_operations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream operations into a table, dropping excluded accounts and deduplicating across the full history."""
    out_dir = output_folder(spark, out_dir)
    table = AppendTable(
        spark, f"{out_dir}/streamed_operations", LOG_SCHEMAS["operation"]
    )
    cleaned_df = first_arrivals(
        arriving_events(Inputs(spark, data_dir), "operation_test")
    )
    run_stream(
        cleaned_df,
        lambda events_df, batch_id: table.write(batch_id, events_df),
        out_dir,
        "clean_operations",
        every,
    )
    return table.read()


def stream_frequency_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    encoded_columns: Sequence[str] = ENCODED_ATTRIBUTES,
) -> DataFrame:
    """Frequency-encode streaming payments using training-period statistics and append them to a table."""
    inputs = Inputs(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    stats_df = value_stats(
        value_usage(
            read_cleaned_log(spark, data_dir, "transaction_train"), encoded_columns
        )
    )
    stats_table = AppendTable(spark, f"{out_dir}/value_history", stats_df.schema)
    # Compute and save the statistics once so the encoding stays consistent across stream restarts.
    saved_stats_df = (
        stats_table.read() if stats_table.batches() else stats_table.write(0, stats_df)
    )

    schema = frequency_encode(
        inputs.table("transaction_test"), saved_stats_df, encoded_columns
    ).schema
    table = AppendTable(spark, f"{out_dir}/encoded_payments", schema)

    def write_batch(payments_df: DataFrame, batch_id: int) -> None:
        table.write(
            batch_id, frequency_encode(payments_df, saved_stats_df, encoded_columns)
        )

    run_stream(
        inputs.stream("transaction_test"),
        write_batch,
        out_dir,
        "frequency_encode",
        every,
    )
    return table.read()
