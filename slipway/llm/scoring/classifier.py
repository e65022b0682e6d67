"""Train a binary classifier for each defect type from labelled documents.

Each word is assigned a strength: its log odds ratio for the defect. A logistic regression then combines
a text's most predictive words with its shape features. Training uses leave-one-out strengths, which exclude
each document's own label, to prevent target leakage and overfitting to memorised words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    xxhash64,
)

from slipway.llm.scoring.text_features import (
    WORD_BUCKETS,
    TextFeatures,
    compute_similarity_keys,
)
from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    rebatch_by_bytes,
    to_list_array,
    to_matrix,
    get_parent_indices,
)
from slipway.sinks.scratch import materialize, release

# Pseudo-count of documents used to smooth each word's defect rate towards the base rate.
_PRIOR_DOCUMENTS = 3
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class DefectModel:
    """Binary classifier for one defect type.

    Attributes:
        base_rate: Smoothed fraction of training documents with the defect.
        strengths: Log odds ratio for each word bucket.
        weights: One coefficient per feature, then the intercept; None if either class had no training examples.
    """

    base_rate: float
    strengths: np.ndarray
    weights: np.ndarray | None

    def evidence(self, features: TextFeatures) -> np.ndarray:
        """Return each text's log-likelihood ratio of defective versus non-defective."""
        if self.weights is None:
            return np.zeros(len(features.shape))
        feature_matrix = features.with_evidence(
            self.strengths[features.buckets].astype(np.float32)
        )
        return (
            feature_matrix @ self.weights[:-1]
            + self.weights[-1]
            - _logit(self.base_rate)
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, defects: Sequence[str], max_training_rows: int
) -> dict[str, DefectModel]:
    """Fit one model per defect on a deterministic random sample of at most `max_training_rows` labelled IDs.

    `labels` has `doc_id` and a boolean column per defect, where null means unknown. Only one document per
    near-duplicate group is used. The driver collects only word bucket counts and a few dozen features per sampled row.
    """
    sample = _sample_training_data(docs, labels, defects, max_training_rows)
    models = {
        defect: _fit_defect_model(sample.select("text", col(defect).alias("label")))
        for defect in defects
    }
    release(sample)
    return models


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, defects: Sequence[str], max_rows: int
) -> DataFrame:
    @arrow_udf("long")
    def similarity_key_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [compute_similarity_keys(batch["text"]) for batch in batches], pa.int64()
        ).combine_chunks()

    doc_labels = labels.groupBy(rows.doc_id()).agg(
        *(bool_or(name).alias(name) for name in defects)
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    labelled_docs = materialize(
        docs.select(*rows.row_key_columns(), rows.text())
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", similarity_key_udf("text"))
    )
    representatives = labelled_docs.groupBy("family").agg(
        F.min("row_hash").alias("row_hash")
    )
    sampled_keys = representatives.orderBy("row_hash").limit(max_rows)
    sample = materialize(
        labelled_docs.join(broadcast(sampled_keys), "row_hash", "left_semi").distinct()
    )
    release(labelled_docs)
    return sample


def _fit_defect_model(sample: DataFrame) -> DefectModel:
    labelled_docs = sample.filter(col("label").isNotNull())
    num_docs, num_defective = labelled_docs.agg(count("*"), count_if("label")).first()
    base_rate = (num_defective + 0.5) / (num_docs + 1)
    if num_defective in (0, num_docs):
        return DefectModel(base_rate, np.empty(0), None)

    doc_freqs = _count_document_frequencies(labelled_docs)
    broadcast_freqs = labelled_docs.sparkSession.sparkContext.broadcast(doc_freqs)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features, word_labels = _extract_features_and_word_labels(batch)
            doc_counts, defect_counts = broadcast_freqs.value[:, features.buckets]
            feature_matrix = features.with_evidence(
                _log_odds_ratios(doc_counts - 1, defect_counts - word_labels, base_rate)
            )
            vectors = to_list_array(
                feature_matrix.ravel(),
                np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1],
            )
            yield pa.record_batch({"values": vectors, "label": batch["label"]})

    table = labelled_docs.mapInArrow(
        featurize, "values array<double>, label boolean"
    ).toArrow()
    broadcast_freqs.destroy()
    weights = _fit_logistic_regression(
        to_matrix(table["values"].combine_chunks()), table["label"].to_numpy()
    )
    return DefectModel(
        base_rate, _log_odds_ratios(*doc_freqs, base_rate).astype(np.float16), weights
    )


def _count_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    """Return each word bucket's document frequency among all documents (row 0) and defective ones (row 1)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts, defect_counts = np.zeros((2, WORD_BUCKETS), np.int64)
        for batch in rebatch_by_bytes(batches):
            features, word_labels = _extract_features_and_word_labels(batch)
            np.add.at(doc_counts, features.buckets, 1)
            np.add.at(defect_counts, features.buckets[word_labels], 1)
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": seen, "holding": doc_counts[seen], "bad": defect_counts[seen]}
        )

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "bucket long, holding long, bad long"
    )
    buckets, *sums = (
        partial_counts.groupBy("bucket").sum("holding", "bad").toArrow().columns
    )
    doc_freqs = np.zeros((2, WORD_BUCKETS), np.int32)
    doc_freqs[:, buckets.to_numpy()] = [column.to_numpy() for column in sums]
    return doc_freqs


def _extract_features_and_word_labels(
    batch: pa.RecordBatch,
) -> tuple[TextFeatures, np.ndarray]:
    features = TextFeatures.of(batch["text"])
    return (
        features,
        batch["label"].to_numpy(zero_copy_only=False)[
            get_parent_indices(features.bounds)
        ],
    )


def _log_odds_ratios(
    doc_counts: np.ndarray, defect_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    smoothed_rate = (defect_counts + _PRIOR_DOCUMENTS * base_rate) / (
        doc_counts + _PRIOR_DOCUMENTS
    )
    return _logit(smoothed_rate) - _logit(base_rate)


def _fit_logistic_regression(
    feature_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit ridge-penalised weights with Newton's method on standardised features. The intercept is returned last."""
    mean = feature_matrix.mean(axis=0)
    std = feature_matrix.std(axis=0) + 1e-3
    design = np.column_stack(
        [(feature_matrix - mean) / std, np.ones(len(feature_matrix))]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / std
    return np.append(coefficients, weights[-1] - coefficients @ mean)


def _logit(prob: np.ndarray | float) -> np.ndarray | float:
    return np.log(prob / (1 - prob))
