"""Tests that estimates stay within their error bounds and that samples are reproducible and exact in size."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from riskweave.operators import sampling
from riskweave.operators.sampling import sample_rows
from riskweave.operators.sketches import estimate_roc_auc
from riskweave.plans.evaluation.metrics import approx_alert_thresholds, approx_roc_auc
from riskweave.plans.features.behaviour import approx_sharing_features
from riskweave.plans.features.pairs import approx_pair_stats
from riskweave.plans.preparation.cleaning import sample_events
from riskweave.plans.profiling.values import approx_frequent_values
from riskweave.sources.schemas import attributes
from tests import brute_force
from tests.support import assert_same_rows, read_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def labelled_event_scores(data_dir):
    tags = {row["uid"]: row["tag"] for row in read_rows(data_dir, "tag_train")}
    scored = [
        row
        for row in read_rows(data_dir, "prior_event_scores")
        if row["score"] is not None
    ]
    return brute_force.group_by_column(
        [row | {"tag": tags[row["uid"]]} for row in scored if row["uid"] in tags],
        "log_name",
    )


def test_approx_distinct_counts_per_merchant_are_within_tolerance(spark, data_dir):
    events_by_merchant = brute_force.group_by_column(
        brute_force.cleaned_events(data_dir, "transaction_train"), "merchant"
    )
    expected = {
        (merchant, name): len(brute_force.group_by_column(events, name))
        for merchant, events in events_by_merchant.items()
        for name in attributes("transaction")
        if name != "merchant"
    }
    estimates = {
        (merchant, name): count
        for merchant, name, count in approx_pair_stats(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_approx_sharing_features_are_within_tolerance(spark, data_dir):
    events = brute_force.cleaned_events(data_dir, "operation_train")
    expected = {}
    for name in attributes("operation", "hour"):
        for rows in brute_force.group_by_column(events, name).values():
            n_accounts = len({row["uid"] for row in rows})
            for row in rows:
                expected.setdefault((row["uid"], name), []).append(n_accounts)
    estimates = approx_sharing_features(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for uid, name, n_events, maximum, minimum, mean in estimates:
        counts = expected[uid, name]
        assert n_events == len(counts)
        assert 1 <= minimum <= mean <= maximum
        assert (maximum, minimum, mean) == pytest.approx(
            (max(counts), min(counts), sum(counts) / n_events), rel=0.03
        )


def test_approx_frequent_values_match_exact_counts(spark, data_dir):
    rows = read_rows(data_dir, "operation_train")
    counts = Counter(
        (name, str(value))
        for row in rows
        for name, value in row.items()
        if value is not None
    )
    expected = [
        (*key, count) for key, count in counts.items() if 100 * count >= len(rows)
    ]
    assert_same_rows(approx_frequent_values(spark, data_dir), expected)


def test_approx_roc_auc_is_within_tolerance(spark, data_dir):
    rows_by_log = labelled_event_scores(data_dir)
    estimates = approx_roc_auc(spark, data_dir).collect()
    assert {row.log_name for row in estimates} == set(rows_by_log)
    for log_name, n_positive, n_negative, estimate in estimates:
        tags, scores = (
            [row[name] for row in rows_by_log[log_name]] for name in ("tag", "score")
        )
        assert (n_positive, n_negative) == (tags.count(1), tags.count(0))
        assert estimate == pytest.approx(brute_force.roc_auc(tags, scores), abs=0.0011)


def test_roc_auc_estimate_handles_near_identical_scores_and_single_class(spark):
    rng = random.Random(0)
    tags = [int(rng.random() < 0.2) for _ in range(5000)]
    scores = [0.5 + 1e-12 * rng.gauss(tag, 1) for tag in tags]
    rows = [
        ("crowded", tag, score) for tag, score in zip(tags, scores, strict=True)
    ] + [("one class", 1, 0.3)]
    estimates_df = estimate_roc_auc(
        spark.createDataFrame(rows, "name string, tag int, score double"), ["name"]
    )
    expected = {
        "crowded": pytest.approx(brute_force.roc_auc(tags, scores), abs=0.0011),
        "one class": None,
    }
    assert dict(estimates_df.select("name", "auc_estimate").collect()) == expected


@pytest.mark.parametrize(
    "data_dir",
    ["large_dir", "medium_dir", "small_dir", "awkward_dir", "empty_dir"],
    indirect=True,
)
def test_approx_alert_thresholds_meet_target_fpr(spark, data_dir):
    rows_by_log = labelled_event_scores(data_dir)
    thresholds = approx_alert_thresholds(spark, data_dir).collect()
    assert len(thresholds) == 3 * len(rows_by_log)
    for log_name, per_mille, n_negative, threshold, fpr, tpr in thresholds:
        negatives, positives = (
            [row["score"] for row in rows_by_log[log_name] if row["tag"] == tag]
            for tag in (0, 1)
        )
        assert n_negative == len(negatives) and threshold in negatives
        assert (
            fpr
            == sum(score > threshold for score in negatives) / len(negatives)
            <= per_mille / 1000 + 0.0002
        )
        assert (
            sum(score >= threshold for score in negatives) / len(negatives)
            >= per_mille / 1000 - 0.0002
        )
        assert tpr == sum(score > threshold for score in positives) / len(positives)


def test_large_log_sample_has_exact_size_and_is_representative(spark, large_dir):
    events_df = spark.read.parquet(f"{large_dir}/operation_train.parquet")
    sample_df = sample_events(spark, large_dir)
    assert sample_df.count() == 100_000
    assert sample_df.exceptAll(events_df).isEmpty()
    sample_pdf, events_pdf = (
        df.select("uid", "day", "os").toPandas() for df in (sample_df, events_df)
    )
    for column in sample_pdf:
        frequencies = [
            pdf[column].value_counts(normalize=True) for pdf in (sample_pdf, events_pdf)
        ]
        assert frequencies[0].sub(frequencies[1], fill_value=0).abs().max() < 0.01


def test_small_log_sample_contains_all_rows(spark, awkward_dir):
    expected = [
        tuple(row.values()) for row in read_rows(awkward_dir, "operation_train")
    ]
    assert_same_rows(sample_events(spark, awkward_dir), expected)


def test_sampling_is_partition_invariant_and_samples_duplicates_independently(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 700)
    df = spark.range(9000).select(when(col("id") >= 3000, col("id")).alias("value"))
    sample = sample_rows(df, 900, seed=3).collect()
    assert len(sample) == 900
    assert sum(row.value is None for row in sample) == pytest.approx(300, abs=50)
    assert_same_rows(
        sample_rows(df.orderBy(desc("value")).repartition(5), 900, seed=3), sample
    )
    assert Counter(sample_rows(df, 900, seed=4).collect()) != Counter(sample)
