"""Default job configuration: excluded accounts, monitored attributes and model hyperparameters."""

from dataclasses import replace

from riskweave.features.behaviour import ExtraFeature
from riskweave.learning.logistic import Logistic
from riskweave.learning.mllib import Forest
from riskweave.learning.trees import BoostedTrees
from riskweave.learning.tuning import SearchSpace

# Outlier account whose activity would distort the value-sharing counts.
EXCLUDED_ACCOUNTS = (17520,)

# Success rate, plus flags for the OS and channel values that separate risky from normal accounts.
EXTRA_FEATURES = (
    ExtraFeature("operation", "success"),
    ExtraFeature("operation", "os", 105),
    ExtraFeature("operation", "os", 107),
    ExtraFeature("transaction", "channel", 118),
    ExtraFeature("transaction", "channel", 119),
)

# Device identifier columns.
DEVICE_CODES = ("device_code1", "device_code2", "device_code3")

# Preselected behaviour features, in the column order used for training.
SELECTED_FEATURES = (
    "device_code1_nunique_x",
    "device1_nunique_uid_mean_x",
    "device_code2_nunique_uid_mean_x",
    "ip1_nunique_uid_min_x",
    "ip1_nunique_uid_mean_x",
    "wifi_nunique_uid_mean",
    "geo_code_count_uid_max_x",
    "trans_amt_nunique",
    "merchant_nunique",
    "trans_type2_nunique",
    "channel_nunique_uid_max",
    "channel_nunique_uid_mean",
    "day_nunique_uid_max_y",
    "amt_src1_nunique_uid_min",
    "amt_src1_nunique_uid_mean",
    "merchant_nunique_uid_max",
    "merchant_nunique_uid_mean",
    "code1_nunique_uid_max",
    "code1_nunique_uid_mean",
    "device_code2_nunique_uid_max_y",
    "market_code_nunique_uid_mean",
    "channel_count_uid_max",
    "channel_count_uid_mean",
    "trans_amt_count_uid_min",
    "amt_src1_count_uid_min",
    "merchant_count_uid_max",
    "merchant_count_uid_min",
    "merchant_count_uid_mean",
    "trans_type1_count_uid_mean",
    "geo_code_count_uid_max_y",
    "trans_type2_count_uid_mean",
    "channel_has_118",
)

# Untuned baselines: standard gradient boosting and regularised second-order boosting.
PLAIN_TREES = BoostedTrees(trees=100, rate=0.1, depth=3)
REGULARISED_TREES = replace(PLAIN_TREES, second_order=True, l2=1, min_child_weight=1)

# Tuned hyperparameters for the behaviour features, with or without pairwise features.
BEHAVIOUR_LEARNERS = {
    "logistic": Logistic(c=10, class_weight="balanced", iterations=1000),
    "boosted": replace(
        PLAIN_TREES, trees=1000, rate=0.3, depth=3, min_split=4, min_leaf=7
    ),
    "subsampled": replace(
        REGULARISED_TREES,
        trees=300,
        rate=0.3,
        depth=5,
        min_gain=0.1,
        row_share=0.8,
        feature_share=0.8,
        l1=0.00001,
    ),
}

# Tuned hyperparameters for the count features.
COUNT_LEARNERS = {
    "logistic": Logistic(c=3, class_weight="balanced", iterations=1000),
    "boosted": replace(PLAIN_TREES, trees=1000, rate=0.3, depth=5, min_split=6),
    "subsampled": replace(
        REGULARISED_TREES,
        trees=500,
        rate=0.3,
        depth=9,
        min_child_weight=5,
        min_gain=0.3,
        row_share=0.7,
        feature_share=0.7,
        l1=0.00001,
    ),
}

# Classifiers available for feature selection on the count features.
SELECTORS = {
    "boosted": PLAIN_TREES,
    "forest": Forest(trees=100),
    "logistic": COUNT_LEARNERS["logistic"],
}

# Learners for event-level models.
EVENT_LEARNERS = {"boosted": REGULARISED_TREES, "forest": Forest()}

# Candidate values for hyperparameter search.
_TREES = (100, 300, 500, 1000)
_RATES = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1)
_DEPTHS = (3, 5, 7, 9)
_SAMPLE_FRACTIONS = (0.6, 0.7, 0.8, 0.9)
SEARCH_SPACES = {
    "logistic": SearchSpace(
        Logistic(),
        {
            "c": (0.01, 0.03, 0.1, 0.3, 1, 3, 10),
            "class_weight": ("none", "balanced"),
            "iterations": (100, 300, 500, 1000),
            "penalty": ("l1", "l2"),
        },
    ),
    "boosted": SearchSpace(
        PLAIN_TREES,
        {
            "trees": _TREES,
            "rate": _RATES,
            "features": ("all", "log2", "sqrt"),
            "depth": _DEPTHS,
            "min_split": (2, 4, 6, 8),
            "min_leaf": (1, 3, 5, 7),
        },
    ),
    "subsampled": SearchSpace(
        REGULARISED_TREES,
        {
            "rate": _RATES,
            "trees": _TREES,
            "depth": _DEPTHS,
            "min_child_weight": (1, 3, 5),
            "min_gain": (0, 0.1, 0.2, 0.3, 0.4),
            "row_share": _SAMPLE_FRACTIONS,
            "feature_share": _SAMPLE_FRACTIONS,
            "l1": (0.00001, 0.01, 0.1, 1, 100),
        },
    ),
}
