"""Spend trends and claims development over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    year,
)

from claimloom.functions.columns import MONEY_TYPE, money_sum, fill_null, safe_divide
from claimloom.functions.dates import month_start, calendar_months_between, utc_date
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import read_grouped_lines
from claimloom.operators.sizing import broadcast_if_small
from claimloom.sources.storage import materialize_with_metrics
from claimloom.sources.tables import read_table


def service_line_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly spend per service line, with rolling 12-month and prior-year amounts."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return compute_monthly_trend(read_grouped_lines(spark, data_dir), group_codes)


def compute_monthly_trend(
    grouped_lines: DataFrame, group_codes: DataFrame
) -> DataFrame:
    """Return one row per month from each service line's first month to its last, zero-filling gaps."""
    lines = with_group_attributes(
        grouped_lines.dropna(subset="fromdate"), group_codes, "service_line"
    )
    totals = struct(count("*").alias("line_count"), money_sum("paid").alias("paid"))
    calendars = (
        lines.groupBy("service_line", month_start("fromdate").alias("month"))
        .agg(totals.alias("cell"))
        .groupBy("service_line")
        .agg(
            map_from_entries(collect_list(struct("month", "cell"))).alias("cells"),
            sequence(F.min("month"), F.max("month"), expr("interval 1 month")).alias(
                "months"
            ),
        )
    )
    month_totals = try_element_at("cells", "service_month")
    monthly_spend = calendars.withColumn("service_month", explode("months")).select(
        "service_line",
        "service_month",
        fill_null(month_totals["line_count"], 0).alias("line_count"),
        fill_null(month_totals["paid"], 0).cast(MONEY_TYPE).alias("paid"),
    )
    month_window = Window.partitionBy("service_line").orderBy("service_month")
    return monthly_spend.withColumns(
        {
            "paid_12_months": F.sum("paid")
            .over(month_window.rowsBetween(-11, 0))
            .cast(MONEY_TYPE),
            "paid_year_before": F.lag("paid", 12).over(month_window),
        }
    )


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each service line's year-over-year cost change into volume, mix and price."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return compute_cost_change_factors(read_grouped_lines(spark, data_dir), group_codes)


def compute_cost_change_factors(
    grouped_lines: DataFrame, group_codes: DataFrame
) -> DataFrame:
    """Compute multiplicative volume, mix and price factors over the groups present in both years."""
    yearly_totals = (
        grouped_lines.filter((col("allowed") > 0) & isnotnull("fromdate"))
        .groupBy("finalgroup", year("fromdate").alias("service_year"))
        .agg(count("*").alias("lines"), money_sum("allowed").alias("allowed"))
    )
    year_window = Window.partitionBy("finalgroup").orderBy("service_year")
    prior_totals = F.lag(struct("service_year", "lines", "allowed")).over(year_window)
    year_pairs = (
        yearly_totals.withColumn("before", prior_totals)
        .filter(col("before.service_year") == col("service_year") - 1)
        .join(
            broadcast_if_small(group_codes.select("finalgroup", "service_line")),
            "finalgroup",
        )
    )
    allowed = money_sum("allowed")
    prior_allowed = money_sum("before.allowed")
    allowed_at_prior_prices = F.sum(
        col("lines") * safe_divide("before.allowed", "before.lines")
    )
    volume_factor = safe_divide(F.sum("lines"), F.sum("before.lines"))
    return year_pairs.groupBy("service_line", "service_year").agg(
        count("*").alias("group_count"),
        prior_allowed.alias("allowed_before"),
        allowed.alias("allowed"),
        volume_factor.alias("volume_factor"),
        (safe_divide(allowed_at_prior_prices, prior_allowed) / volume_factor).alias(
            "mix_factor"
        ),
        safe_divide(allowed, allowed_at_prior_prices).alias("price_factor"),
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run-off triangle of paid amounts by service month and reporting lag."""
    return build_lag_triangle(read_table(spark, data_dir, "claim_lines"))


def build_lag_triangle(lines: DataFrame) -> DataFrame:
    """Build a dense triangle through the latest received month, with chain-ladder development factors."""
    lag = calendar_months_between(utc_date("received_at"), "fromdate")
    incremental_paid, metrics = materialize_with_metrics(
        lines.filter(lag >= 0)
        .groupBy(
            month_start("fromdate").alias("service_month"), lag.alias("lag_months")
        )
        .agg(money_sum("paid").alias("paid")),
        latest=F.max(add_months("service_month", col("lag_months"))),
    )
    max_lag = calendar_months_between(
        lit(metrics["latest"]).cast("date"), "service_month"
    )
    development_window = Window.partitionBy("service_month").orderBy("lag_months")
    triangle = (
        incremental_paid.groupBy("service_month")
        .agg(
            map_from_entries(collect_list(struct("lag_months", "paid"))).alias("cells")
        )
        .withColumn("lag_months", explode(sequence(lit(0), max_lag)))
        .withColumn(
            "paid", fill_null(try_element_at("cells", "lag_months"), 0).cast(MONEY_TYPE)
        )
        .withColumn(
            "paid_to_date", F.sum("paid").over(development_window).cast(MONEY_TYPE)
        )
        .withColumn("next", lead("paid_to_date").over(development_window))
    )
    lag_window = Window.partitionBy("lag_months")
    paid_with_next_lag = when(isnotnull("next"), col("paid_to_date"))
    factor = safe_divide(
        F.sum("next").over(lag_window), F.sum(paid_with_next_lag).over(lag_window)
    )
    return triangle.withColumn("development_factor", factor).drop("cells", "next")


def estimate_unreported_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incurred but not reported (IBNR) amounts per service month from historical run-off."""
    return estimate_ultimate_paid(
        build_lag_triangle(read_table(spark, data_dir, "claim_lines"))
    )


def estimate_ultimate_paid(triangle: DataFrame) -> DataFrame:
    """Estimate each month's `ultimate_paid` from the output of `build_lag_triangle`.

    Uses the chain-ladder method: paid to date times the development factors of all remaining lags.
    Null factors default to 1.
    """
    lag_factor = struct(
        "lag_months", fill_null("development_factor", 1.0).alias("factor")
    )
    # The array has one entry per lag month.
    factors = triangle.agg(sort_array(collect_set(lag_factor))["factor"]).scalar()
    remaining_factors = F.slice("factors", col("lag_months") + 1, array_size("factors"))
    cumulative_factor = aggregate(
        remaining_factors, lit(1.0), lambda product, factor: product * factor
    )
    latest_diagonal = triangle.groupBy("service_month").agg(
        F.max("lag_months").alias("lag_months"),
        max_by("paid_to_date", "lag_months").alias("paid_to_date"),
    )
    return latest_diagonal.withColumn("factors", factors).select(
        *latest_diagonal.columns,
        (col("paid_to_date") * cumulative_factor).alias("ultimate_paid"),
        (col("paid_to_date") * (cumulative_factor - 1)).alias("unreported_paid"),
    )
