"""Size-limited samples of labelled texts for training the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from tickerloom.llm.frames import materialise, sanitise_text


class SampleLimits(NamedTuple):
    """The maximum number of texts and bytes of text to sample for each of the two classes."""

    rows: int = 4_000
    text_bytes: int = 16 * 2**20


class LabelledSample(NamedTuple):
    """Untruncated texts, their labels, and the positive rate across all labelled texts."""

    texts: pa.Array
    labels: np.ndarray
    prior: float


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleLimits = SampleLimits(),
) -> LabelledSample:
    """Sample the distinct texts in ``docs`` whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    Selects the texts with the lowest hashes, so the sample is independent of ids, row order and
    partitioning, and duplicates count once. Null text is treated as empty, and a text with both
    labels may be sampled for each. Only ids and hashes are shuffled.
    """
    text = coalesce(sanitise_text(), lit(""))
    texts = docs.select("doc_id", text.alias("text"), xxhash64(text).alias("hash"))
    doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    text_sizes = texts.select("doc_id", "hash", octet_length("text").alias("size"))
    candidates = text_sizes.join(
        doc_labels.where(col("label").isin(0, 1)).distinct(), "doc_id"
    )
    candidates = candidates.groupBy("label", "hash", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    candidates = materialise(candidates, "labelled")

    def sample_class(label: int) -> pa.Table:
        eligible = candidates.where(
            (col("label") == label) & (col("size") <= bounds.text_bytes)
        )
        bottom_k = eligible.orderBy("hash").limit(bounds.rows).toArrow()
        return bottom_k.filter(
            np.cumsum(bottom_k["size"].to_numpy()) <= bounds.text_bytes
        )

    sampled_keys = docs.sparkSession.createDataFrame(
        pa.concat_tables([sample_class(0), sample_class(1)]), candidates.schema
    )
    rows = texts.join(broadcast(sampled_keys), ["doc_id", "hash"]).select(
        "hash", "label", "text"
    )
    rows = (
        rows.distinct()
        .toArrow()
        .sort_by([("hash", "ascending"), ("label", "ascending")])
    )
    total_count, positive_count = candidates.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior = (positive_count + 0.5) / (total_count + 1)
    return LabelledSample(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), prior
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
