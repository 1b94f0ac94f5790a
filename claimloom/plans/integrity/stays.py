"""Detection of outpatient services billed during an inpatient stay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimloom.domain import LINE_KEY
from claimloom.functions.lines import has_valid_member, is_inpatient, is_outpatient
from claimloom.operators.ordered import max_of, sum_of, with_preceding
from claimloom.sources.tables import read_table


def services_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outpatient facility lines dated within an inpatient stay of the same member."""
    return find_lines_within_stays(read_table(spark, data_dir, "claim_lines"))


def find_lines_within_stays(lines: DataFrame) -> DataFrame:
    """Return outpatient lines within stays, with the number of such stays and the earliest one.

    Admission and discharge days are excluded. To avoid a range join, lines and stay events are
    unioned into one timeline per member, and a running sum tracks the number of open stays.
    """
    lines = lines.filter(has_valid_member())
    services = lines.filter(is_outpatient() & isnotnull("fromdate")).select(
        "member_id", col("fromdate").alias("day"), LINE_KEY, "paid"
    )
    timeline = _build_stay_events(lines).unionByName(services, allowMissingColumns=True)
    running_aggs = {"stay_count": sum_of("opens"), "stay": max_of("stay")}
    # Stay events have a null line key, so they sort before lines on the same day.
    with_stays = with_preceding(
        timeline, ["member_id"], ["day", LINE_KEY], running_aggs, hot_in=lines
    )
    return with_stays.filter(isnotnull(LINE_KEY) & (col("stay_count") > 0)).select(
        LINE_KEY,
        "member_id",
        col("day").alias("fromdate"),
        "paid",
        "stay_count",
        "stay.stay_claimid",
        "stay.stay_from",
        "stay.stay_to",
    )


def _build_stay_events(lines: DataFrame) -> DataFrame:
    """Build events for the days on which a stay opens, becomes the oldest open stay, or closes."""
    start, end = col("stay_from"), col("stay_to")
    stays = (
        lines.filter(is_inpatient() & isnotnull("claimid"))
        .groupBy("member_id", col("claimid").alias("stay_claimid"))
        .agg(
            F.min("claim_fromdate").alias("stay_from"),
            F.max("claim_todate").alias("stay_to"),
        )
        .filter(datediff(end, start) > 1)
    )
    running_aggs = {"earlier_end": max_of(end)}
    stays = with_preceding(
        stays, ["member_id"], [start, "stay_claimid"], running_aggs, hot_in=lines
    )
    first_full_day = date_add(start, 1)
    oldest_from = greatest(first_full_day, "earlier_end")
    oldest_stay = when(oldest_from < end, struct(start, "stay_claimid", end))
    events = [
        struct(day.alias("day"), lit(delta).alias("opens"), lit(stay).alias("stay"))
        for day, delta, stay in (
            (first_full_day, 1, None),
            (oldest_from, 0, oldest_stay),
            (end, -1, None),
        )
    ]
    return stays.select("member_id", inline(array(*events)))
