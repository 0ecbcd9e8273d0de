"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOG_NAMES = ("operation", "transaction")
SPLITS = ("train", "test")
LOG_TABLES = tuple(f"{log_name}_{split}" for split in SPLITS for log_name in LOG_NAMES)

# The table that lists the accounts of each split.
ACCOUNT_LISTS = {"train": "tag_train", "test": "scoring_users"}

# Numeric column types, shared by all tables. All other columns are strings.
_NUMBER_TYPES: dict[str, DataType] = {
    "uid": LongType(),
    "day": IntegerType(),
    "success": DoubleType(),
    "os": IntegerType(),
    "channel": IntegerType(),
    "trans_amt": LongType(),
    "bal": LongType(),
    "tag": IntegerType(),
    "change_id": LongType(),
    "line_id": LongType(),
    "line_no": LongType(),
    "score": DoubleType(),
}


def _schema(columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NUMBER_TYPES.get(name, StringType()))
            for name in columns.split()
        ]
    )


LOG_SCHEMAS = {
    "operation": _schema(
        "uid day time mode success os version device1 device2 device_code1 device_code2 device_code3 "
        "ip1 ip2 ip1_sub ip2_sub mac1 mac2 wifi geo_code"
    ),
    "transaction": _schema(
        "uid day time channel trans_amt bal amt_src1 amt_src2 merchant code1 code2 trans_type1 trans_type2 "
        "acc_id1 acc_id2 acc_id3 device1 device2 device_code1 device_code2 device_code3 "
        "ip1 ip1_sub mac1 geo_code market_code market_type"
    ),
}

TABLE_SCHEMAS = {
    **{
        f"{log_name}_{split}": LOG_SCHEMAS[log_name]
        for split in SPLITS
        for log_name in LOG_NAMES
    },
    "tag_train": _schema("uid tag"),
    "scoring_users": _schema("uid"),
    "tag_changes": _schema("change_id uid tag"),
    "export_lines": _schema("line_id file_name line_no line_text"),
    "prior_scores": _schema("uid model score"),
    "prior_event_scores": _schema("uid log_name score"),
}

# Quantitative log columns; all other attributes are categorical.
QUANTITIES = ("day", "time", "success", "trans_amt", "bal")


def attributes(log_name: str, *derived_columns: str) -> list[str]:
    """Return a log's column names except ``uid``, followed by ``derived_columns``."""
    return [name for name in LOG_SCHEMAS[log_name].names if name != "uid"] + list(
        derived_columns
    )


def categories(log_name: str) -> list[str]:
    """Return the names of a log's categorical attributes."""
    return [name for name in attributes(log_name) if name not in QUANTITIES]
