"""Jobs that encode individual events as numeric features."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.features.events import fit_event_encoder
from riskweave.functions.clock import PART_POSITIONS, seconds_of_day
from riskweave.operators.cleaning import with_time_parts
from riskweave.operators.encoding import (
    build_code_book,
    fill_nulls,
    compute_modes,
    value_counts,
)
from riskweave.operators.joins import with_labels
from riskweave.operators.reshape import union_with_source
from riskweave.sources.files import write_table
from riskweave.sources.inputs import Inputs
from riskweave.sources.schemas import categories
from riskweave.workspace import output_folder


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join account labels onto the training transactions. Unlabelled accounts get a null label."""
    inputs = Inputs(spark, data_dir)
    return with_labels(inputs.table("transaction_train"), inputs.labels())


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, minute, second and second of day from each training event's time."""
    times = union_with_source(Inputs(spark, data_dir).logs("train"), "log_name").select(
        "log_name", "uid", "day", "time"
    )
    return with_time_parts(times, *PART_POSITIONS).withColumn(
        "second_of_day", seconds_of_day()
    )


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the training operations with each column's mode."""
    events = Inputs(spark, data_dir).table("operation_train")
    return fill_nulls(events, compute_modes(value_counts(events, events.columns)))


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign integer codes to the categorical values in both training logs and write the code book."""
    logs = Inputs(spark, data_dir).logs("train")
    counts = union_with_source(
        {name: value_counts(events, categories(name)) for name, events in logs.items()},
        "log_name",
    )
    return write_table(
        build_code_book(counts, by=["log_name"]),
        output_folder(spark, out_dir),
        "category_codes",
    )


def encoded_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit imputation values and category codes on the training transactions, save them and encode the test split."""
    inputs = Inputs(spark, data_dir)
    encoder = fit_event_encoder("transaction", inputs.table("transaction_train"))
    encoder.save(f"{output_folder(spark, out_dir)}/transaction_encoder")
    return encoder.transform(inputs.table("transaction_test"))
