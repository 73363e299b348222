"""Score document quality with an additive model trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.frames import create_local_df
from orderlake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    Term,
    fit_additive_model,
)
from orderlake.llm.arrays import make_text_udf
from orderlake.llm.documents import store, hash_to_uniform
from orderlake.llm.text_features import FEATURE_NAMES, extract_text_features

MAX_EXAMPLES = 40_000
QUALITY_THRESHOLD = 0.3

MODEL_SCHEMA = """intercept double, terms array<struct<
    features: array<string>, edges: array<array<double>>, log_odds: array<double>>>"""


@dataclass(frozen=True)
class QualityModel:
    classifier: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        predict_proba = self.classifier.probabilities
        return make_text_udf(
            lambda texts: predict_proba(extract_text_features(texts)), "double"
        )(text)

    def tables(self) -> dict[tuple[str, ...], Term]:
        """Return the lookup tables keyed by feature names. With the intercept, they determine the score."""
        return {
            tuple(FEATURE_NAMES[feature] for feature in term.features): term
            for term in self.classifier.terms
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        terms = [
            (
                names,
                [bin_edges.tolist() for bin_edges in term.edges],
                term.table.ravel(),
            )
            for names, term in self.tables().items()
        ]
        create_local_df(
            spark, [(self.classifier.intercept, terms)], MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model. Its scores are identical to the original's."""
        model_row = spark.read.parquet(path).first()
        terms = (
            Term(
                tuple(map(FEATURE_NAMES.index, term.features)),
                tuple(map(np.array, term.edges)),
                np.reshape(
                    term.log_odds, [len(bin_edges) + 1 for bin_edges in term.edges]
                ),
            )
            for term in model_row.terms
        )
        return cls(AdditiveModel(model_row.intercept, tuple(terms)))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train on a deterministic random sample of at most ``max_examples`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Null or invalid labels and those with no
    matching document are skipped. Duplicate rows count once. With no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    valid_labels = store(valid_labels, "usable-labels")
    sampling_key = hash_to_uniform("doc_id")
    candidates = valid_labels.filter(sampling_key * valid_labels.count() < max_examples)
    sample = candidates.orderBy(sampling_key, "quality").limit(max_examples)
    features_udf = make_text_udf(
        lambda texts: list(map(bytes, extract_text_features(texts))), "binary"
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features_udf("text").alias("features"))
        .distinct()
        .orderBy(sampling_key, "quality", "features")
        .limit(max_examples)
        .collect()
    )
    features = np.frombuffer(b"".join(row.features for row in examples), np.float64)
    targets = np.array([row.quality for row in examples], np.float64)
    return QualityModel(
        fit_additive_model(features.reshape(-1, len(FEATURE_NAMES)), targets, config)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Identical texts score the same."""
    return documents.select("doc_id", model.score("text").alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``."""
    return documents.filter(model.score("text") >= threshold)
