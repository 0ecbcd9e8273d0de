"""Score accounts with per-feature explanations for manual review."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.learning.models import Scorer, fit_models
from riskweave.learning.reasons import compute_feature_effects, typical_values
from riskweave.plans.modelling.matrices import BehaviourMatrices
from riskweave.plans.modelling.selection import selected_behaviour_matrix
from riskweave.plans.modelling.settings import JobSettings
from riskweave.presets import BEHAVIOUR_LEARNERS
from riskweave.sources.files import read_document, write_document, write_table
from riskweave.sources.inputs import Inputs
from riskweave.workspace import output_folder


def score_with_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Score a period's accounts with saved models and report each feature's effect on each account's risk score.

    If ``models_dir`` (the ``models`` directory of a previous run) is given, only the test logs and test
    account list are read. Otherwise, the models are first trained on all labelled accounts and saved.
    """
    inputs = Inputs(spark, data_dir, settings.file_names)
    out_dir = output_folder(spark, out_dir)
    if models_dir is None:
        models_dir = f"{out_dir}/models"
        _train_and_save(inputs, settings, models_dir)
    baselines = read_document(spark, models_dir, "typical_values")
    models = {
        name: Scorer.load(spark, f"{models_dir}/{name}").model
        for name in BEHAVIOUR_LEARNERS
    }
    matrix = BehaviourMatrices(inputs).scoring(list(baselines))
    return write_table(
        compute_feature_effects(matrix, models, list(baselines.values())),
        out_dir,
        "reasons",
    )


def _train_and_save(inputs: Inputs, settings: JobSettings, models_dir: str) -> None:
    learners = settings.adjust(BEHAVIOUR_LEARNERS)
    train_matrix = selected_behaviour_matrix(inputs)
    for name, model in fit_models([train_matrix], learners)[0].items():
        Scorer(model, train_matrix.names).save(inputs.spark, f"{models_dir}/{name}")
    baselines = dict(zip(train_matrix.names, typical_values(train_matrix), strict=True))
    write_document(inputs.spark, baselines, models_dir, "typical_values")
