"""Jobs that ingest and audit raw CSV data.

The source is the files in ``csv_dir`` if given, otherwise the ``export_lines`` table in the input directory.
"""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.reshape import union_all
from riskweave.sources.deliveries import (
    LoadedLog,
    audit_files,
    list_files,
    parse_lines,
    read_lines,
)
from riskweave.sources.files import write_table
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_NAMES
from riskweave.workspace import output_folder


def ingest_operation_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load raw operation files into a typed table, quarantining invalid lines."""
    return _ingest(Inputs(spark, data_dir), "operation", out_dir, csv_dir)


def ingest_transaction_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load raw transaction files into a typed table, quarantining invalid lines."""
    return _ingest(Inputs(spark, data_dir), "transaction", out_dir, csv_dir)


def ingest_file_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Count each source file's lines by parse status."""
    lines = (
        read_lines(list_files(spark, csv_dir))
        if csv_dir
        else Inputs(spark, data_dir).table("export_lines")
    )
    line_statuses = union_all(
        parse_lines(lines, log_name).select("file_name", "status")
        for log_name in LOG_NAMES
    )
    return write_table(
        audit_files(line_statuses), output_folder(spark, out_dir), "file_audit"
    )


def _ingest(
    inputs: Inputs, log_name: str, out_dir: str | None, csv_dir: str | None
) -> DataFrame:
    log = LoadedLog(inputs.spark, output_folder(inputs.spark, out_dir), log_name)
    log.load(log.unloaded_lines(csv_dir) if csv_dir else inputs.table("export_lines"))
    return log.accepted.read()
