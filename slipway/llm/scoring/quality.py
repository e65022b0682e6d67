"""Detect junk and toxic documents by combining a text classifier with host and path priors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log, log1p, tanh, when, xxhash64

from slipway.llm.scoring.classifier import DefectModel, fit_classifier
from slipway.llm.scoring.site_priors import with_site_priors
from slipway.llm.scoring.text_features import TextFeatures
from slipway.llm.support import rows
from slipway.llm.support.arrays import rebatch_by_bytes
from slipway.sinks.scratch import materialize

MAX_TRAINING_ROWS = 20_000
_DEFECTS = ("junk", "toxic")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, posterior probabilities `p_quality` and `p_toxic`, and `kept` flag.

    `labels` provides `quality` and `toxic` (0 or 1) for a subset of ids, at most `max_training_rows` of which
    are used to train the text classifier. Its predictions for all documents are aggregated by `host` and by
    `path` within each host. The path's smoothed rate is the prior, which is updated with the document's own
    evidence. A document is rejected if its junk or toxic probability exceeds `threshold`. The last three
    columns are the components of `p_quality`: `text_quality`, `host_quality` and `path_quality`.

    A text that is null or has no words is junk. Null hosts and paths are grouped like any other value. Null
    labels are treated as unknown, and conflicting labels for an id resolve to the worse one. With no labels,
    every text containing words is kept. Rows with null or duplicate ids each get a result. Long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    return _classify_documents(
        docs, labels, host, path, threshold, max_training_rows
    ).drop("row_hash")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that `classify_quality` marks as `kept`, with all their original columns."""
    accepted = _classify_documents(
        docs, labels, host, path, threshold, max_training_rows
    ).filter("kept")
    return rows.unpack_rows(
        rows.join_on_row_key(
            rows.pack_rows(docs, [host, path]),
            accepted.select("doc_id", "row_hash"),
            "left_semi",
        )
    )


def _classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    defects = labels.select(
        "doc_id", col("quality").cast("int") == 0, col("toxic").cast("int") == 1
    )
    models = fit_classifier(
        docs, defects.toDF("doc_id", *_DEFECTS), _DEFECTS, max_training_rows
    )
    text_posteriors = {
        name: _posterior(name, lit(model.base_rate)) for name, model in models.items()
    }
    scored = materialize(
        _score_texts(docs, host, path, models).withColumns(text_posteriors)
    )
    p_junk, p_toxic = (_posterior(name, col(f"{name}_path_rate")) for name in _DEFECTS)
    p_junk = when(col("has_words"), p_junk).otherwise(1.0)
    return with_site_priors(scored, _DEFECTS).select(
        "doc_id",
        "row_hash",
        (1 - p_junk).alias("p_quality"),
        p_toxic.alias("p_toxic"),
        (greatest(p_junk, p_toxic) <= threshold).alias("kept"),
        (1 - col("junk")).alias("text_quality"),
        (1 - col("junk_host_rate")).alias("host_quality"),
        (1 - col("junk_path_rate")).alias("path_quality"),
    )


def _score_texts(
    docs: DataFrame, host: Column, path: Column, models: dict[str, DefectModel]
) -> DataFrame:
    """Return each row's keys and evidence per defect. The number of word buckets fixes the model size."""
    models_broadcast = docs.sparkSession.sparkContext.broadcast(models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            features = TextFeatures.of(batch["text"])
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in ("doc_id", "row_hash", "host", "path")
                    },
                    "has_words": features.bounds[1:] > features.bounds[:-1],
                    **{
                        f"{name}_evidence": model.evidence(features)
                        for name, model in models_broadcast.value.items()
                    },
                }
            )

    host_key = xxhash64(host.isNull(), host)
    keyed_docs = docs.select(
        *rows.row_key_columns([host, path]),
        host_key.alias("host"),
        xxhash64(host_key, path.isNull(), path).alias("path"),
        rows.text(),
    )
    evidence_schema = ", ".join(f"{name}_evidence double" for name in models)
    return keyed_docs.mapInArrow(
        score_partition,
        f"doc_id long, row_hash long, host long, path long, has_words boolean, {evidence_schema}",
    )


def _posterior(defect: str, prior: Column) -> Column:
    return (1 + tanh((col(f"{defect}_evidence") + log(prior) - log1p(-prior)) / 2)) / 2
