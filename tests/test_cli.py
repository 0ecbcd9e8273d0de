"""CLI tests, using small models to keep end-to-end job runs fast."""

from pathlib import Path

import pytest
from riskweave.catalog import discover_jobs
from riskweave.cli import build_parser, build_job_kwargs, main
from tests.support import assert_matches_sql

SMALL_MODELS = [
    "--set",
    "logistic.iterations=5",
    "boosted.trees=3",
    "subsampled.trees=3",
]


def parse_job_arguments(spark, command_line):
    return build_job_kwargs(
        spark, build_parser().parse_args(f"{command_line} --input data".split())
    )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_options_map_to_job_parameters(spark):
    assert parse_job_arguments(spark, "sample_events --size 5") == {
        "size": 5,
        "seed": 0,
    }
    assert parse_job_arguments(spark, "clean_operations --output o --excluded 1 2") == {
        "out_dir": "o",
        "excluded": [1, 2],
    }
    assert parse_job_arguments(spark, "weighted_tpr --weights 0.1=0.5 0.2=0.5") == {
        "weights": {0.1: 0.5, 0.2: 0.5}
    }
    assert parse_job_arguments(spark, "pair_encode --pairs ip1,mac1") == {
        "pairs": [("ip1", "mac1")]
    }
    assert parse_job_arguments(spark, "value_count_pivot --values os=[101,102]") == {
        "values": {"os": [101, 102]}
    }


def test_result_option_writes_parquet(spark, small_dir, out_dir):
    assert main(["roc_auc", "--input", small_dir, "--result", out_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(out_dir), discover_jobs()["roc_auc"], small_dir
    )
