"""Event-level features: a numeric encoding of every log attribute."""

from pyspark.sql import DataFrame

from riskweave.features.matrix import FeatureMatrix
from riskweave.operators.cleaning import count_copies
from riskweave.operators.encoding import EventEncoder
from riskweave.sources.schemas import attributes, categories


def fit_event_encoder(log_name: str, events: DataFrame) -> EventEncoder:
    """Fit imputation values and categorical encodings on a raw log."""
    return EventEncoder.fit(events, attributes(log_name), categories(log_name))


def build_event_matrix(encoder: EventEncoder, events: DataFrame) -> FeatureMatrix:
    """Encode each distinct event once, with ``copies`` as its weight for training, metrics and pooling."""
    return FeatureMatrix.from_columns(
        encoder.transform(count_copies(events)), encoder.attributes
    )
