"""Episodes of care and return visits after procedures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    substring,
    when,
)

from claimloom.functions.columns import money_sum, safe_divide
from claimloom.functions.lines import has_valid_member, is_inpatient, is_outpatient
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import read_grouped_lines
from claimloom.operators.skew import skew_join
from claimloom.sources.tables import read_table

_PROCEDURE_TYPE = "2"
_EMERGENCY_ROOM = "23"


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each member's services into episodes of care per diagnosis family."""
    return build_care_episodes(read_table(spark, data_dir, "claim_lines"))


def build_care_episodes(lines: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize lines by member and diagnosis family, and return one row per episode.

    A family is the first three characters of the diagnosis code. Gaps are computed over distinct
    service dates, which keeps window partitions small even for high-volume members.
    """
    partition_cols = ["member_id", "diagnosis_family"]
    valid_lines = lines.filter(
        has_valid_member() & isnotnull("fromdate") & (col("icddiag1") != "")
    )
    valid_lines = valid_lines.withColumn(
        "diagnosis_family", substring("icddiag1", 1, 3)
    )
    visits = valid_lines.groupBy(
        *partition_cols, "fromdate", "claimid", "providerid"
    ).agg(count("*").alias("lines"), F.sum("paid").alias("paid"))
    date_window = Window.partitionBy(*partition_cols).orderBy("fromdate")
    gap = datediff("fromdate", lag("fromdate").over(date_window))
    episode_days = (
        valid_lines.select(*partition_cols, "fromdate")
        .distinct()
        .withColumn(
            "episode_no",
            (count_if(gap > max_gap_days).over(date_window) + 1).cast("int"),
        )
    )
    return (
        skew_join(
            visits, episode_days, [*partition_cols, "fromdate"], hot_in=valid_lines
        )
        .groupBy(*partition_cols, "episode_no")
        .agg(
            F.min("fromdate").alias("first_day"),
            F.max("fromdate").alias("last_day"),
            F.sum("lines").alias("line_count"),
            count_distinct("claimid").alias("claim_count"),
            count_distinct("providerid").alias("provider_count"),
            money_sum("paid").alias("paid"),
        )
    )


def returns_after_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an outpatient procedure is followed by emergency or inpatient care."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return compute_return_rates(read_grouped_lines(spark, data_dir), group_codes)


def compute_return_rates(
    grouped_lines: DataFrame, group_codes: DataFrame, max_days: int = 30
) -> DataFrame:
    """Compute each procedure group's share of cases with an acute visit 1 to `max_days` days later.

    To avoid a range join between cases and return visits, lines are aggregated to one row per
    member and day, and a window function finds the next acute care date.
    """
    is_case = is_outpatient() & (col("finalgrouptype") == _PROCEDURE_TYPE)
    is_acute = (col("pos") == _EMERGENCY_ROOM) | is_inpatient()
    member_days = (
        with_group_attributes(grouped_lines, group_codes, "finalgrouptype")
        .filter(has_valid_member() & isnotnull("fromdate") & (is_case | is_acute))
        .groupBy("member_id", "fromdate")
        .agg(
            collect_set(when(is_case, col("finalgroup"))).alias("cases"),
            bool_or(is_acute).alias("acute"),
        )
    )
    latest_first = Window.partitionBy("member_id").orderBy(desc("fromdate"))
    lookahead_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_acute_date = F.min(when(col("acute"), col("fromdate"))).over(lookahead_window)
    days_to_return = when(col("wait") <= max_days, col("wait"))
    return (
        member_days.withColumn("wait", datediff(next_acute_date, "fromdate"))
        .withColumn("finalgroup", explode("cases"))
        .groupBy("finalgroup")
        .agg(
            count("*").alias("case_count"),
            count(days_to_return).alias("return_count"),
            safe_divide(count(days_to_return), count("*")).alias("return_rate"),
            avg(days_to_return).alias("mean_days"),
        )
    )
