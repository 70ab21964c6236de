"""Score document quality from a small labelled set using co-training (Blum and Mitchell, 1998).

One logistic classifier uses text features and another uses page metadata. In each round, both score
all unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels. A
held-out labelled set is used to calibrate each view and to weight the two in the final score.

Features, predictions and scores are computed for all documents on the executors. Only fitting uses
a sample, whose size is limited by ``CoTrainingConfig``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from farspan.kernels.distance import iter_row_chunks
from farspan.kernels.tables import concat
from farspan.limits import require_positive
from farspan.llm.batches import derive_columns
from farspan.llm.quality_views import VIEWS, extract_feature_views, feature_matrix
from farspan.plans.cluster import materialize_parquet
from farspan.plans.joins import lookup_join

_RIDGE_PENALTY = 0.3
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for co-training the text and metadata classifiers."""

    #: Input columns for the metadata view.
    metadata: Sequence[str] = ("source", "lang", "n_chars")
    #: Maximum number of labelled documents to use. A quarter are held out for calibration.
    max_labelled: int = 20_000
    n_exchanges: int = 3
    #: Increase in each view's pseudo-label limit per co-training round.
    pseudo_labels_per_exchange: int = 2_000
    #: Minimum calibrated probability for a prediction to be used as a pseudo-label.
    confidence: float = 0.95


class _Logistic(NamedTuple):
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "_Logistic":
        """Fit ridge logistic regression using Newton's method with backtracking line search."""
        design = np.hstack([features, np.ones((len(features), 1), features.dtype)])
        theta = np.zeros(design.shape[1], design.dtype)

        def loss(theta: np.ndarray) -> float:
            log_loss = np.logaddexp(0, np.where(labels, -1.0, 1.0) * (design @ theta))
            return log_loss.sum() + _RIDGE_PENALTY / 2 * theta @ theta

        for _ in range(_MAX_NEWTON_STEPS):
            p = _sigmoid(design @ theta)
            prev_loss = loss(theta)
            scale = np.sqrt(p * (1 - p))[:, None]
            scaled = (
                design[chunk] * scale[chunk]
                for chunk in iter_row_chunks(len(design), len(theta) // 8)
            )
            hessian = sum(
                (rows.T @ rows for rows in scaled), _RIDGE_PENALTY * np.eye(len(theta))
            )
            gradient = (p - labels) @ design + _RIDGE_PENALTY * theta
            step = np.linalg.solve(hessian, gradient).astype(design.dtype)
            while loss(theta - step) > prev_loss:
                step /= 2
            theta = theta - step
            if prev_loss - loss(theta) <= 1e-4 * prev_loss:
                break
        return cls(theta[:-1], float(theta[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights).astype(float) + self.bias


class QualityModel(NamedTuple):
    """A calibrated classifier for each view, and one that combines their log odds."""

    views: dict[str, _Logistic]
    combined: _Logistic
    #: Number of pseudo-labels each view received from the other.
    n_pseudo_labels: dict[str, int]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace ``views`` with the probabilities ``text_score, metadata_score, score``."""

        def score_batch(views: pa.Array) -> dict:
            log_odds = _predict_log_odds(self.views, views)
            view_scores = {
                f"{view}_score": _sigmoid(logits)
                for view, logits in zip(VIEWS, log_odds.T)
            }
            return view_scores | {"score": _sigmoid(self.combined.log_odds(log_odds))}

        score_schema = "text_score double, metadata_score double, score double"
        return derive_columns(features_df, "views", score_batch, score_schema)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> tuple[DataFrame, QualityModel]:
    """Return ``doc_id, label, text_score, metadata_score, score`` per row, and the fitted model.

    ``labels`` has ``doc_id`` and a boolean ``label`` that is true for good documents; scores are
    the probability of that class. Documents with only null labels or with conflicting labels are
    treated as unlabelled. Null metadata is its own category, duplicate rows get identical scores,
    and all scores are 0.5 if there are no labels. Texts are not truncated, and null text is treated
    as empty. Extra columns are ignored, and empty input produces no rows.
    """
    require_positive(max_labelled=config.max_labelled)
    unanimous_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    doc_labels = labels.groupBy("doc_id").agg(unanimous_label)
    sampling_key = xxhash64("doc_id", "text_hash") / 2.0**64 + 0.5
    features_df = materialize_parquet(
        extract_feature_views(docs, config.metadata).withColumn("draw", sampling_key)
    )
    features_df = materialize_parquet(
        lookup_join(features_df, doc_labels, ["doc_id"], "left")
    )

    labelled = features_df.filter("label IS NOT NULL")
    sample = _sample(labelled, labelled.count(), config.max_labelled).toArrow()
    # Split by text hash so duplicates cannot leak into the calibration set and reward overfitting.
    is_calibration = sample["text_hash"].to_numpy() % 4 == 0
    sample = sample.select(["views", "label"])
    train_set = sample.filter(~is_calibration)
    calibration_set = sample.filter(is_calibration)

    model = _fit_quality_model(
        train_set, {view: train_set[:0] for view in VIEWS}, calibration_set
    )
    unlabelled = features_df.filter("label IS NULL").select("draw", "views")
    positive_rate = (np.count_nonzero(sample["label"]) + 1) / (len(sample) + 2)
    for round_num in range(1, config.n_exchanges + 1):
        total_quota = round_num * config.pseudo_labels_per_exchange
        quotas = {
            True: int(total_quota * positive_rate),
            False: int(total_quota * (1 - positive_rate)),
        }
        pseudo_labelled = _select_pseudo_labels(
            unlabelled, model, quotas, config.confidence
        )
        model = _fit_quality_model(train_set, pseudo_labelled, calibration_set)
    return model.score(features_df.select("doc_id", "label", "views")), model


def _sample(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest ``draw``, prefiltering to limit the sort."""
    candidates = df.filter(col("draw") <= (1.1 * sample_size + 100) / max(1, n_rows))
    return candidates.orderBy("draw").limit(sample_size)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    model: QualityModel,
    quotas: dict[bool, int],
    min_confidence: float,
) -> dict[str, pa.Table]:
    """For each view, sample documents of both classes that the other view predicts confidently.

    Pseudo-labels are reselected in every round, so early mistakes can be corrected.
    """

    def build_pseudo_label(teacher_view: str, student_view: str) -> Column:
        score = col(f"{teacher_view}_score")
        label = when(greatest(score, 1 - score) >= min_confidence, score > 0.5)
        return struct(lit(student_view).alias("pupil"), label.alias("label"))

    pseudo_labels = inline(
        array(build_pseudo_label(*VIEWS), build_pseudo_label(*reversed(VIEWS)))
    )
    candidates = materialize_parquet(
        model.score(unlabelled)
        .select("draw", pseudo_labels)
        .filter("label IS NOT NULL")
    )
    samples = [
        _sample(
            candidates.filter(
                (candidates.pupil == student_view) & (candidates.label == label)
            ),
            n,
            quotas[label],
        )
        for student_view, label, n in candidates.groupBy("pupil", "label")
        .count()
        .collect()
    ]
    selected = reduce(DataFrame.unionByName, samples, candidates.limit(0)).distinct()
    rows = (
        lookup_join(unlabelled, selected, ["draw"])
        .dropDuplicates(["draw", "pupil"])
        .toArrow()
    )
    rows = rows.sort_by("draw")
    return {view: rows.filter(rows["pupil"].to_numpy() == view) for view in VIEWS}


def _fit_quality_model(
    train_set: pa.Table, pseudo_labelled: dict[str, pa.Table], calibration_set: pa.Table
) -> QualityModel:
    holdout_views = calibration_set["views"].combine_chunks()
    holdout_labels = calibration_set["label"].to_numpy()
    classifiers = {}
    for view in VIEWS:
        rows = concat([train_set, pseudo_labelled[view].select(train_set.column_names)])
        features = feature_matrix(rows["views"].combine_chunks(), view)
        base_model = _Logistic.fit(features, rows["label"].to_numpy())
        raw_log_odds = base_model.log_odds(feature_matrix(holdout_views, view))
        (slope,), intercept = _Logistic.fit(raw_log_odds[:, None], holdout_labels)
        classifiers[view] = _Logistic(
            float(slope) * base_model.weights,
            float(slope) * base_model.bias + intercept,
        )
    combined = _Logistic.fit(
        _predict_log_odds(classifiers, holdout_views), holdout_labels
    )
    return QualityModel(
        classifiers, combined, {view: len(pseudo_labelled[view]) for view in VIEWS}
    )


def _predict_log_odds(
    classifiers: dict[str, _Logistic], views: pa.StructArray
) -> np.ndarray:
    return np.stack(
        [classifiers[view].log_odds(feature_matrix(views, view)) for view in VIEWS], 1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
