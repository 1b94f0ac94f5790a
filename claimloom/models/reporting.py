"""Shared helpers for writing predictions and model quality metrics."""

import logging

from pyspark.sql import DataFrame

from claimloom.sources.storage import write_table

_LOG = logging.getLogger(__name__)


def store_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write the predictions and return a DataFrame backed by the written files."""
    return write_table(predictions, f"{output_dir}/predictions.parquet")


def report_quality(metrics: DataFrame, output_dir: str) -> None:
    """Write and log a single-row table of model quality metrics."""
    saved_metrics = write_table(metrics, f"{output_dir}/quality.parquet")
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info(
            "quality of the model in %s: %s", output_dir, saved_metrics.first().asDict()
        )
