"""Model for a member's next-year cost."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    quarter,
    sqrt,
    when,
)

from claimloom.functions.columns import MONEY_TYPE, money_sum, fill_null, safe_divide
from claimloom.functions.dates import age_in_years
from claimloom.functions.lines import has_assigned_group
from claimloom.models.metrics import rank_correlation
from claimloom.models.reporting import report_quality, store_predictions
from claimloom.operators.listings import GROUP_LIST, with_latest_listing
from claimloom.sources.storage import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from claimloom.sources.tables import read_tables

_GROUP_TYPES = ("1", "2", "3", "4", "5", "6", "7")
_MAX_AGE = 100
_L2_PENALTY = 0.1


def predict_member_cost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2017
) -> DataFrame:
    """Predict each member's cost in `year` from age, sex and prior-year utilization."""
    output_path = resolve_output_folder(spark, output_dir, "predict_member_cost")
    table_names = ("claim_lines", "grouped_claims", "members")
    lines, grouped_claims, members = read_tables(spark, data_dir, *table_names)
    utilization = materialize(aggregate_yearly_utilization(lines, grouped_claims))

    fit_cost_model(build_member_features(members, utilization, year - 2)).save(
        f"{output_path}/model"
    )
    model = PipelineModel.load(f"{output_path}/model")
    actual_col = f"cost_{year}"
    scored = model.transform(
        build_member_features(members, utilization, year - 1)
    ).select(
        "member_id",
        col("cost").alias(f"cost_{year - 1}"),
        col("next_cost").alias(actual_col),
        "predicted_cost",
    )
    predictions = store_predictions(scored, output_path)
    cost_ratio = predictions.agg(
        safe_divide(F.sum("predicted_cost"), F.sum(actual_col))
    ).scalar()
    metrics = rank_correlation(predictions, "predicted_cost", actual_col)
    report_quality(metrics.withColumn("predicted_over_actual", cost_ratio), output_path)
    return predictions


def aggregate_yearly_utilization(
    lines: DataFrame, grouped_claims: DataFrame
) -> DataFrame:
    """Aggregate cost and grouped service counts per member and year."""
    list_columns = {**GROUP_LIST, "finalgrouptype": "itemfinalgrouptype"}
    return (
        with_latest_listing(lines, grouped_claims, list_columns)
        .groupBy("member_id", F.year("fromdate").alias("year"))
        .agg(*(expr.alias(name) for name, expr in _utilization_aggregates().items()))
    )


def build_member_features(
    members: DataFrame, utilization: DataFrame, year: int
) -> DataFrame:
    """Build each member's features and `cost` from `year` only, with `next_cost` as the target."""
    this_year = utilization.filter(col("year") == year)
    next_year = utilization.filter(col("year") == year + 1)
    age = age_in_years(lit(date(year, 12, 31)), "dob")
    return (
        members.distinct()
        .join(this_year, "member_id", "left")
        .join(
            next_year.select("member_id", col("cost").alias("next")),
            "member_id",
            "left",
        )
        .withColumn("age", when(age.between(0, _MAX_AGE), age / _MAX_AGE))
        .select(
            "member_id",
            fill_null("cost", 0).cast(MONEY_TYPE).alias("cost"),
            fill_null("next", 0).cast(MONEY_TYPE).alias("next_cost"),
            *(
                fill_null(expr.cast("double"), 0.0).alias(name)
                for name, expr in _feature_columns().items()
            ),
        )
    )


def fit_cost_model(features: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the square root of cost, calibrated to match the actual total.

    High-cost members have the most variance, so the transform and a lower weight limit their
    influence. The normal equation solver needs one pass and cannot diverge. One all-zero dummy
    row is added so the fit succeeds on any training set.
    """
    label = col("label")
    weight = col("weight")
    cost = F.pow("root_cost", 2)
    dummy_row = features.sparkSession.sql("SELECT 0D AS label")
    labelled, metrics = materialize_with_metrics(
        features.withColumn("label", _sqrt_cost("next_cost"))
        .unionByName(dummy_row, allowMissingColumns=True)
        .fillna(0.0),
        mean_cost=avg(cost),
    )
    train_df = labelled.withColumn("weight", 1 / (1 + cost / (metrics.mean_cost or 1)))
    mean, mean_square = (
        F.sum(weight * x) / F.sum(weight) for x in (label, label * label)
    )
    (label_std,) = train_df.agg(sqrt(F.abs(mean_square - mean * mean))).first()

    assembler = VectorAssembler(
        inputCols=list(_feature_columns()), outputCol="features"
    )
    # Spark interprets regParam in label units, so scale it by the label's standard deviation.
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=_L2_PENALTY * label_std
    )
    sqrt_model = Pipeline(stages=[assembler, regression]).fit(train_df)

    squared_sql = "pow(greatest(prediction, 0), 2)"
    calibration_ratio = fill_null(
        safe_divide(F.sum(label * label), F.sum(F.expr(squared_sql))), 1.0
    )
    (scale,) = sqrt_model.transform(train_df).agg(calibration_ratio).first()
    back_transform_sql = (
        f"SELECT *, {scale}D * {squared_sql} AS predicted_cost FROM __THIS__"
    )
    return PipelineModel(
        [*sqrt_model.stages, SQLTransformer(statement=back_transform_sql)]
    )


def _sqrt_cost(cost_col: str) -> Column:
    """Clamp cost at zero and take its square root. Reversals can make a yearly total negative."""
    return sqrt(greatest(cost_col, lit(0)))


def _utilization_aggregates() -> dict[str, Column]:
    group_type = col("finalgrouptype")
    return {
        "cost": money_sum("allowed"),
        "lines": count("*"),
        "recent_lines": count_if(quarter("fromdate") == 4),
        "days": array_size(collect_set("fromdate")),
        "groups": array_size(
            collect_set(when(has_assigned_group(), col("finalgroup")))
        ),
        **{f"type_{code}_lines": count_if(group_type == code) for code in _GROUP_TYPES},
    }


def _feature_columns() -> dict[str, Column]:
    age = col("age")
    return {
        "age": age,
        "age_squared": age * age,
        "age_unknown": age.isNull(),
        "female": col("gender") == "F",
        "root_cost": _sqrt_cost("cost"),
        "had_services": isnotnull("lines"),
        **{
            f"log_{name}": log1p(greatest(name, lit(0)))
            for name in _utilization_aggregates()
        },
    }
