"""Model for the expected allowed amount of a claim line.

Price is multiplicative in units, procedure fee, provider price level, place of service and
inflation. Log price is therefore a sum of effects, which are fitted by median polish. Medians
are robust to outliers and minimize the absolute error.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    regr_slope,
    when,
)

from claimloom.domain import LINE_KEY
from claimloom.functions.columns import fill_null, safe_divide
from claimloom.models.reporting import report_quality, store_predictions
from claimloom.operators.sizing import is_small
from claimloom.operators.skew import detect_hot_keys, join_summary, salted_join
from claimloom.sources.storage import (
    materialize_as_table,
    resolve_output_folder,
    write_table,
)
from claimloom.sources.tables import read_table

_HOLDOUT_START = date(2017, 1, 1)

# Shrinkage per factor, as a pseudo-count of zero-effect cells that pulls its medians toward zero.
_FACTOR_SHRINKAGE = {"hcpcs": 0.0, "providerid": 0.5, "pos": 10.0}
_BACKFIT_ITERATIONS = 2
# Maximum number of years to extrapolate the inflation trend beyond the training range.
_TREND_HORIZON = 2


class PriceModel(NamedTuple):
    """A fitted price model: an `effect` per `factor` and `level`, and one row of constants."""

    effects: DataFrame
    constants: DataFrame

    def save(self, path: str) -> "PriceModel":
        """Write the model to a new directory and return the reloaded copy."""
        return PriceModel(
            *(write_table(df, f"{path}/{name}") for name, df in self._asdict().items())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by `save`."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def predict_allowed_amount(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: date = _HOLDOUT_START,
) -> DataFrame:
    """Predict the allowed amount for holdout lines and for lines where it is null."""
    output_path = resolve_output_folder(spark, output_dir, "predict_allowed_amount")
    lines = read_table(spark, data_dir, "claim_lines")
    before_holdout = fill_null(col("fromdate") < hold_out_from, False)
    train_df = lines.filter(before_holdout & (col("allowed") > 0))

    model = fit_price_model(train_df).save(f"{output_path}/model")
    scored = predict_prices(lines.filter(~before_holdout | isnull("allowed")), model)
    output_df = scored.select(LINE_KEY, "hcpcs", "allowed", "expected_allowed")
    predictions = store_predictions(output_df, output_path)
    report_quality(_compute_error_metrics(predictions, train_df), output_path)
    return predictions.drop("hcpcs")


def fit_price_model(lines: DataFrame) -> PriceModel:
    """Fit the model on lines with a positive allowed amount, scanning the input once."""
    log_price = avg(log(safe_divide("allowed", _normalized_units()))).alias("price")
    year = F.year("fromdate").alias("year")
    cells = materialize_as_table(lines.groupBy(*_FACTOR_SHRINKAGE, year).agg(log_price))
    stats = cells.agg(
        fill_null(F.min("year"), 0).alias("first_year"),
        fill_null(F.max("year"), 0).alias("last_year"),
        fill_null(_approx_median(col("price")), 0.0).alias("base"),
    ).first()
    get_hot_keys = _make_hot_key_lookup(cells)
    residual = col("price") - stats.base - col("effects")
    year_offset = fill_null(col("year") - stats.last_year, 0)

    effects, trend = {}, 0.0
    for _ in range(_BACKFIT_ITERATIONS):
        for factor, shrinkage in _FACTOR_SHRINKAGE.items():
            effects.pop(factor, None)
            weight = count("*") / (count("*") + shrinkage)
            effects[factor] = materialize_as_table(
                _with_effects(cells, effects, get_hot_keys)
                .groupBy(lit(factor).alias("factor"), col(factor).alias("level"))
                .agg(
                    (weight * _approx_median(residual - trend * year_offset)).alias(
                        "effect"
                    )
                )
            )
        by_year = _with_effects(cells, effects, get_hot_keys).groupBy("year")
        yearly_residuals = by_year.agg(_approx_median(residual).alias("y"))
        (trend,) = yearly_residuals.agg(fill_null(regr_slope("y", "year"), 0.0)).first()

    constants = {
        name: lit(value) for name, value in {**stats.asDict(), "trend": trend}.items()
    }
    one_row = lines.sparkSession.range(0, 1, numPartitions=1).select()
    return PriceModel(
        reduce(DataFrame.union, effects.values()), one_row.withColumns(constants)
    )


def predict_prices(lines: DataFrame, model: PriceModel) -> DataFrame:
    """Add `expected_allowed`. Factor levels not seen in training have zero effect."""
    constants = model.constants.first()
    year = greatest(
        least(
            fill_null(F.year("fromdate"), constants.last_year),
            lit(constants.last_year + _TREND_HORIZON),
        ),
        lit(constants.first_year - _TREND_HORIZON),
    )
    log_price = (
        constants.base + constants.trend * (year - constants.last_year) + col("effects")
    )
    effects = {
        factor: model.effects.filter(col("factor") == factor)
        for factor in _FACTOR_SHRINKAGE
    }
    expected = (exp(log_price) * _normalized_units()).alias("expected_allowed")
    return _with_effects(lines, effects, _make_hot_key_lookup(lines)).select(
        *lines.columns, expected
    )


def _make_hot_key_lookup(df: DataFrame) -> Callable[[str], Column | None]:
    """Return a function that runs `detect_hot_keys` lazily and caches the result per factor."""
    return cache(lambda factor: detect_hot_keys(df, [factor]))


def _with_effects(
    df: DataFrame,
    effects: Mapping[str, DataFrame],
    get_hot_keys: Callable[[str], Column | None],
) -> DataFrame:
    """Add an `effects` column with the sum of the given factor effects for each row."""
    result = df.withColumn("effects", lit(0.0))
    for factor, levels in effects.items():
        lookup = levels.select(col("level").alias(factor), "effect")
        lookup, hot_keys = (
            (broadcast(lookup), None)
            if is_small(lookup)
            else (lookup, get_hot_keys(factor))
        )
        joined = salted_join(
            result, lookup, [factor], hot_keys, "left", nulls_equal=True
        )
        total = col("effects") + fill_null("effect", 0.0)
        result = joined.withColumn("effects", total).drop("effect")
    return result


def _compute_error_metrics(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a per-procedure mean baseline."""
    amount = col("allowed").cast("double")
    procedure_means = train_df.groupBy("hcpcs").agg(avg(amount).alias("mean"))
    baseline = coalesce("mean", train_df.agg(avg(amount)).scalar())
    priced_lines = join_summary(
        predictions.filter(amount > 0), procedure_means, ["hcpcs"], "left"
    )
    return priced_lines.withColumn("baseline", baseline).agg(
        count("*").alias("priced_lines"),
        avg(F.abs(log(safe_divide("expected_allowed", amount)))).alias("log_error"),
        avg(F.abs(log(safe_divide("baseline", amount)))).alias("baseline_log_error"),
    )


def _normalized_units() -> Column:
    return when(col("units") != 0, F.abs("units")).otherwise(1).cast("double")


def _approx_median(value: Column) -> Column:
    """Approximate the median, averaging the two middle values for small groups."""
    percentiles = percentile_approx(value, [0.499, 0.501], 1000)
    return (percentiles[0] + percentiles[1]) / 2
