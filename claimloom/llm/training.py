"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from claimloom.llm.frames import store
from claimloom.sources.storage import scratch_space

_SAMPLE_SCHEMA = pa.schema(
    {"draw": pa.int64(), "label": pa.int64(), "weight": pa.float64()}
)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of distinct, untruncated texts to the driver.

    Each class gets at most half of `max_rows` and `max_bytes`. `labels` has a `doc_id` and a `label`
    of 0 or 1; other labels are ignored. Conflicting labels on identical texts resolve to 1. Returns
    `text`, `label` and a `weight` that restores the class sizes, ordered by the sampling hash.
    """
    text = coalesce("text", lit(""))
    hashed_docs = docs.select(
        "doc_id", xxhash64(text).alias("draw"), text.alias("text")
    )
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_rows = []
    with scratch_space(docs.sparkSession):
        candidates = store(
            hashed_docs.select("doc_id", "draw", octet_length("text").alias("size"))
            .join(store(valid_labels), "doc_id")
            .groupBy("draw")
            .agg(F.max("label").alias("label"), F.max("size").alias("size"))
        )
        for label, class_size in candidates.groupBy("label").count().collect():
            class_candidates = candidates.filter(col("label") == label)
            sampled_hashes, remaining_bytes = [], max_bytes // 2
            for row in class_candidates.orderBy("draw").take(max_rows // 2):
                if row.size <= remaining_bytes:
                    sampled_hashes.append(row.draw)
                    remaining_bytes -= row.size
            weight = class_size / max(len(sampled_hashes), 1)
            sampled_rows += [
                {"draw": text_hash, "label": label, "weight": weight}
                for text_hash in sampled_hashes
            ]
    sample_keys = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, _SAMPLE_SCHEMA)
    )
    sample = hashed_docs.drop("doc_id").join(broadcast(sample_keys), "draw").distinct()
    return sample.toArrow().sort_by("draw").drop_columns("draw").combine_chunks()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic function of a few raw scores, fitted on held-out texts."""

    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit the calibration, dropping features until all coefficients are non-negative."""
        active_features = np.arange(scores.shape[1])
        coefficients = np.zeros(scores.shape[1])
        while (
            (params := _fit_logistic(scores[:, active_features], labels, weights))[:-1]
            < 0
        ).any():
            active_features = np.delete(active_features, params[:-1].argmin())
        coefficients[active_features] = params[:-1]
        return cls(coefficients, float(params[-1]))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of raw scores."""
        return sigmoid((scores * self.coefficients).sum(axis=1) + self.intercept)


def _fit_logistic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, with the intercept last. Label smoothing keeps the solution finite."""
    num_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
    )
    design, weights = (
        np.column_stack([scores, np.ones(len(labels))]),
        weights / weights.mean(),
    )
    ridge, params = 0.01 * np.eye(design.shape[1]), np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + candidate @ ridge @ candidate / 2
        )

    for _ in range(50):
        probabilities = sigmoid(design @ params)
        gradient = design.T @ (weights * (probabilities - targets)) + ridge @ params
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities)) @ design + ridge
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        params = min((params - step / 4**exponent for exponent in range(6)), key=loss)
    return params
