"""Jobs that validate the inputs, clean the logs and sample smaller datasets for trial runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from riskweave.operators.cleaning import Accounts, distinct_accounts
from riskweave.operators.ordering import top_n_rows
from riskweave.operators.profiling import check_coverage
from riskweave.operators.reshape import union_with_source
from riskweave.operators.sampling import sample_rows
from riskweave.plans.logs import read_cleaned_log
from riskweave.presets import EXCLUDED_ACCOUNTS
from riskweave.sources.files import write_table
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import ACCOUNT_LISTS, LOG_TABLES, SPLITS
from riskweave.workspace import output_folder


def input_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail fast on invalid input, then report the coverage between each log and its account list."""
    inputs = Inputs(spark, data_dir)
    inputs.validate([*LOG_TABLES, *ACCOUNT_LISTS.values()])
    coverage = {
        f"{log_name}_{split}": check_coverage(events, inputs.accounts(split))
        for split in SPLITS
        for log_name, events in inputs.logs(split).items()
    }
    return union_with_source(coverage, "table_name")


def clean_operations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    excluded: Accounts = EXCLUDED_ACCOUNTS,
) -> DataFrame:
    """Write both operation logs without excluded accounts or exact duplicates, partitioned by split and day."""
    return _write_cleaned(spark, data_dir, "operation", out_dir, excluded)


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    excluded: Accounts = EXCLUDED_ACCOUNTS,
) -> DataFrame:
    """Write both transaction logs without excluded accounts or exact duplicates, partitioned by split and day."""
    return _write_cleaned(spark, data_dir, "transaction", out_dir, excluded)


def scoring_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts in the test logs as unlabelled, for runs without a scoring list."""
    return distinct_accounts(Inputs(spark, data_dir).logs("test").values())


def sample_events(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of training operations."""
    return sample_rows(Inputs(spark, data_dir).table("operation_train"), size, seed)


def first_events(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Return the earliest training operations as a deterministic input for trial runs."""
    events = Inputs(spark, data_dir).table("operation_train")
    sort_cols = dict.fromkeys(["day", "time", "uid", *events.columns])
    return top_n_rows(events, [asc_nulls_last(name) for name in sort_cols], size)


def _write_cleaned(
    spark: SparkSession,
    data_dir: str,
    log_name: str,
    out_dir: str | None,
    excluded: Accounts,
) -> DataFrame:
    cleaned = union_with_source(
        {
            split: read_cleaned_log(spark, data_dir, f"{log_name}_{split}", excluded)
            for split in SPLITS
        },
        "split",
    )
    return write_table(
        cleaned,
        output_folder(spark, out_dir),
        f"clean_{log_name}",
        partition_by=["split", "day"],
    )
