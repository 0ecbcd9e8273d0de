"""Jobs that incrementally update stored labels, statistics and features as new batches arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskweave.operators.cleaning import clean_events, exclude_accounts
from riskweave.operators.incremental import LabelStore, SharingStore, ValueStatsStore
from riskweave.presets import DEVICE_CODES, EXCLUDED_ACCOUNTS
from riskweave.sources.inputs import Inputs
from riskweave.sources.manifest import Manifest
from riskweave.sources.schemas import attributes
from riskweave.workspace import output_folder

# Day-range predicate for each weekly batch, keyed by batch ID.
WEEKLY_BATCHES = {
    1: "day <= 7",
    2: "day BETWEEN 8 AND 14",
    3: "day BETWEEN 15 AND 21",
    4: "day > 21 OR day IS NULL",
}

REFRESHED_ATTRIBUTES = (*DEVICE_CODES, "ip1", "mac1", "wifi")


def label_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid label correction for each account into the stored label table."""
    inputs = Inputs(spark, data_dir)
    store = LabelStore(spark, output_folder(spark, out_dir))
    store.initialise(inputs.labels())
    store.apply(inputs.table("tag_changes"))
    return store.labels.read()


def incremental_value_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge weekly batches of training transactions into the stored per-value account and event counts."""
    transactions = Inputs(spark, data_dir).table("transaction_train")
    store = ValueStatsStore(
        spark, output_folder(spark, out_dir), attributes("transaction", "hour")
    )
    for batch_id, day_filter in WEEKLY_BATCHES.items():
        # Duplicate events have the same day, so each batch can be deduplicated independently.
        store.merge(
            batch_id, clean_events(transactions.where(day_filter), EXCLUDED_ACCOUNTS)
        )
    return store.stats.read()


def incremental_sharing_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored sharing features with the latest day of operations and return the changed rows.

    Only files added since the last run are read. Late-arriving events, dated before the latest day in those files,
    are applied first. If there are no new files, the refresh is a no-op and returns the previous run's rows.
    """
    out_dir = output_folder(spark, out_dir)
    store = SharingStore(spark, out_dir, REFRESHED_ATTRIBUTES)
    manifest = Manifest(
        Inputs(spark, data_dir), "operation_train", f"{out_dir}/sharing_deliveries"
    )
    last_delivery_id = manifest.record_new_files()
    for delivery_id in range(store.features.next_batch() // 2, last_delivery_id + 1):
        events = exclude_accounts(manifest.rows(delivery_id), EXCLUDED_ACCOUNTS)
        is_latest_day = col("day").eqNullSafe(events.agg(F.max("day")).first()[0] or 0)
        store.refresh(2 * delivery_id, events.where(~is_latest_day))
        store.refresh(2 * delivery_id + 1, events.where(is_latest_day))
    return store.changes(2 * last_delivery_id + 1)
