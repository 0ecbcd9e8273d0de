"""Readers for the cleaned and filtered logs that most jobs use as input."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.cleaning import Accounts, clean_events, exclude_accounts
from riskweave.presets import EXCLUDED_ACCOUNTS
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import LOG_NAMES


def read_cleaned_log(
    spark: SparkSession,
    data_dir: str,
    table: str,
    excluded: Accounts = EXCLUDED_ACCOUNTS,
) -> DataFrame:
    """Read a log, dropping excluded accounts and exact duplicates."""
    return clean_events(Inputs(spark, data_dir).table(table), excluded)


def read_cleaned_logs(
    inputs: Inputs, split: str, excluded: Accounts = EXCLUDED_ACCOUNTS
) -> dict[str, DataFrame]:
    """Return both cleaned logs of a split, keyed by log name."""
    return {
        log_name: clean_events(events, excluded)
        for log_name, events in inputs.logs(split).items()
    }


def read_filtered_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a log without excluded accounts, keeping duplicates for operators that ignore or drop them."""
    return exclude_accounts(
        Inputs(spark, data_dir).columnar_table(table), EXCLUDED_ACCOUNTS
    )


def read_filtered_logs(
    inputs: Inputs, split: str, excluded: Accounts = EXCLUDED_ACCOUNTS
) -> dict[str, DataFrame]:
    """Return both logs of a split, keyed by log name, dropping excluded accounts but keeping duplicates."""
    return {
        name: exclude_accounts(inputs.columnar_table(f"{name}_{split}"), excluded)
        for name in LOG_NAMES
    }
