"""Ingestion of raw CSV log deliveries, with per-line validation and exactly-once file loading.

A delivery is a DataFrame of ``line_id, file_name, line_no, line_text``. Files are matched to logs
by file name prefix, and the first line of each file is its header.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskweave.concurrency import parallel_map
from riskweave.functions.clock import is_valid_time
from riskweave.functions.csv_fields import (
    split_record,
    strict_cast,
    unquote,
    normalize_nulls,
)
from riskweave.operators.joins import lookup_join
from riskweave.operators.ordering import running_totals
from riskweave.operators.reshape import prevent_inlining
from riskweave.sources.files import escape_glob
from riskweave.sources.schemas import LOG_SCHEMAS
from riskweave.sources.versioned import AppendTable
from riskweave.workspace import disposable_stages, materialize

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
REJECTION_REASONS = ("bad_shape", "bad_uid", "bad_time", "bad_number")
STATUSES = ("skipped", *REJECTION_REASONS, "accepted")
QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line_text string"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, file_name`` for each file in a folder without reading its contents."""
    listing = spark.read.format("binaryFile").load(escape_glob(folder))
    return listing.select("path", substring_index("path", "/", -1).alias("file_name"))


def read_lines(files: DataFrame, last_line_id: int = 0) -> DataFrame:
    """Read the listed CSV files as a delivery, assigning line IDs starting after ``last_line_id``.

    Large files are read in parallel splits; line numbers are then derived from per-split row counts.
    """
    spark = files.sparkSession
    raw_df = spark.read.text(
        [escape_glob(row.path) for row in files.select("path").collect()]
    )
    lines = materialize(
        raw_df.select(
            monotonically_increasing_id().alias("row"),
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
    )
    split_key = ["file_name", "split_start"]
    split_stats = lines.groupBy(*split_key).agg(
        F.max("row").alias("last_row"), count("*").alias("lines")
    )
    split_ends = running_totals(split_stats, split_key, ["lines"]).withColumn(
        "last_line_no",
        F.sum("lines").over(Window.partitionBy("file_name").orderBy("split_start")),
    )
    rows_to_end = col("last_row") - col("row")
    id_cols = {
        "line_id": last_line_id + col("running_lines") - rows_to_end,
        "line_no": col("last_line_no") - rows_to_end,
    }
    return lines.join(split_ends, split_key).withColumns(id_cols).select(*LINE_COLUMNS)


def parse_lines(lines: DataFrame, log_name: str) -> DataFrame:
    """Parse one log's lines into typed columns and set ``status`` to the first matching entry in ``STATUSES``.

    The raw text of accepted lines is set to null to avoid storing their data twice.
    """
    schema = LOG_SCHEMAS[log_name]
    fields = prevent_inlining(split_record(col("line_text"), len(schema)))
    split_df = lines.where(col("file_name").startswith(f"{log_name}_")).select(
        *LINE_COLUMNS, fields.alias("fields")
    )
    raw_df = split_df.withColumns(
        {name: unquote(get("fields", index)) for index, name in enumerate(schema.names)}
    )
    raw_df = raw_df.withColumns(
        {name: normalize_nulls(col(name)) for name in schema.names}
    )

    numeric_cols = {
        column.name: strict_cast(col(column.name), column.dataType)
        for column in schema
        if not isinstance(column.dataType, StringType)
    }
    has_bad_number = reduce(
        or_,
        (
            col(name).isNotNull() & value.isNull()
            for name, value in numeric_cols.items()
        ),
    )
    status = (
        when((col("line_no") == 1) | (col("line_text") == ""), "skipped")
        .when(col("fields").isNull(), "bad_shape")
        .when(numeric_cols["uid"].isNull(), "bad_uid")
        .when(~is_valid_time(col("time")), "bad_time")
        .when(has_bad_number, "bad_number")
        .otherwise("accepted")
    )
    parsed_df = raw_df.withColumns({"status": status, **numeric_cols}).drop("fields")
    return parsed_df.withColumn(
        "line_text", when(col("status") != "accepted", col("line_text"))
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by status."""
    status_counts = [
        count_if(col("status") == status).alias(f"n_{status}") for status in STATUSES
    ]
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"), *status_counts
    )


class LoadedLog:
    """A log's typed table, partitioned by day, with its quarantine table and manifest of loaded files."""

    def __init__(self, spark: SparkSession, out_dir: str, log_name: str):
        self.spark = spark
        self.log_name = log_name
        schema = StructType(
            [StructField("line_id", LongType()), *LOG_SCHEMAS[log_name]]
        )
        self.accepted = AppendTable(
            spark, f"{out_dir}/{log_name}", schema, partition_by=["day"]
        )
        self.quarantine = AppendTable(
            spark, f"{out_dir}/{log_name}_quarantine", QUARANTINE_SCHEMA
        )
        self.files = AppendTable(
            spark,
            f"{out_dir}/{log_name}_files",
            "file_name string, last_line_id bigint",
        )

    def store(self, batch_id: int, parsed_df: DataFrame) -> None:
        """Write a batch's accepted lines to the log table and its rejected lines to the quarantine table."""
        outputs = {
            self.accepted: parsed_df.where(col("status") == "accepted"),
            self.quarantine: parsed_df.where(
                col("status").isin(*REJECTION_REASONS)
            ).withColumnRenamed("status", "reason"),
        }
        parallel_map(
            self.spark, lambda table: table.write(batch_id, outputs[table]), outputs
        )

    def unloaded_lines(self, folder: str) -> DataFrame:
        """Read lines from this log's new files in ``folder`` without opening previously loaded files."""
        log_files = list_files(self.spark, folder).where(
            col("file_name").startswith(f"{self.log_name}_")
        )
        last_line_id = self.files.read().agg(F.max("last_line_id")).first()[0]
        return read_lines(
            log_files.join(self.files.read(), "file_name", "left_anti"),
            last_line_id or 0,
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest lines from files that have not been loaded yet.

        The file manifest is committed last, so an interrupted load is retried with the same batch ID.
        """
        batch_id = self.files.next_batch()
        new_lines = lookup_join(lines, self.files.read(), ["file_name"], "left_anti")
        with disposable_stages():
            parsed_df = materialize(parse_lines(new_lines, self.log_name))
            self.store(batch_id, parsed_df)
            self.files.write(
                batch_id,
                parsed_df.groupBy("file_name").agg(
                    F.max("line_id").alias("last_line_id")
                ),
            )
