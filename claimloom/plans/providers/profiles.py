"""Provider service and pricing profiles, benchmarked against all providers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    row_number,
    year,
)

from claimloom.domain import NOT_PROCESSED
from claimloom.functions.columns import money_sum, safe_divide
from claimloom.functions.lines import has_assigned_group, is_processed
from claimloom.functions.parsing import WEIGHT_TYPE, try_parse
from claimloom.operators.describe import with_group_attributes
from claimloom.operators.listings import get_latest_listings, read_grouped_lines
from claimloom.operators.skew import join_summary
from claimloom.sources.storage import materialize
from claimloom.sources.tables import read_table


def provider_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's yearly mean weight per visit with the mean across all providers."""
    return case_mix(read_table(spark, data_dir, "grouped_claims"))


def case_mix(responses: DataFrame) -> DataFrame:
    """Compute case mix per provider and year, using only the latest response for each line."""
    responses = responses.withColumns(
        {
            "providerid": col("nationalprovideridentifier"),
            "service_year": year("admitdate"),
        }
    )
    list_columns = {"visit": "itemvisitid", "weight": "itemadjustedgroupweight"}
    weighted_lines = (
        get_latest_listings(
            responses,
            list_columns,
            ["claimprocessedflag", "providerid", "service_year"],
        )
        .withColumn("weight", try_parse("weight", WEIGHT_TYPE))
        .filter(is_processed() & (col("visit") != "") & isnotnull("weight"))
    )
    provider_totals = materialize(
        weighted_lines.groupBy("providerid", "service_year").agg(
            count_distinct("result_id", "visit").alias("visit_count"),
            F.sum("weight").cast("decimal(22,4)").alias("total_weight"),
        )
    )
    yearly_means = provider_totals.groupBy("service_year").agg(
        safe_divide(F.sum("total_weight"), F.sum("visit_count")).alias("overall")
    )
    case_mix = safe_divide("total_weight", "visit_count")
    return join_summary(provider_totals, yearly_means, ["service_year"]).select(
        *provider_totals.columns,
        case_mix.alias("case_mix"),
        safe_divide(case_mix, "overall").alias("case_mix_index")
    )


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's allowed amounts with the average cost of the same groups."""
    return compute_price_index(read_grouped_lines(spark, data_dir))


def compute_price_index(grouped_lines: DataFrame) -> DataFrame:
    """Compute each provider's allowed-to-expected ratio, using yearly group means as expected costs."""
    peer_keys = ["finalgroup", "service_year"]
    provider_group_totals = materialize(
        grouped_lines.filter((col("allowed") > 0) & has_assigned_group())
        .dropna(subset=["providerid", "fromdate"])
        .withColumn("service_year", year("fromdate"))
        .groupBy("providerid", *peer_keys)
        .agg(count("*").alias("lines"), money_sum("allowed").alias("allowed"))
    )
    means = provider_group_totals.groupBy(*peer_keys).agg(
        safe_divide(F.sum("allowed"), F.sum("lines")).alias("mean")
    )
    expected = F.sum(col("lines") * col("mean"))
    return (
        join_summary(provider_group_totals, means, peer_keys)
        .groupBy("providerid")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("allowed").alias("allowed"),
            expected.alias("expected"),
            safe_divide(money_sum("allowed"), expected).alias("price_index"),
        )
    )


def top_groups_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's top five groups by paid amount."""
    group_codes = read_table(spark, data_dir, "group_codes")
    return get_top_groups(read_grouped_lines(spark, data_dir), group_codes)


def get_top_groups(
    grouped_lines: DataFrame, group_codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each provider's `top_n` groups by paid amount. Lines are aggregated before ranking."""
    by_provider = Window.partitionBy("providerid")
    ranked = (
        grouped_lines.filter(
            (col("finalgroup") != NOT_PROCESSED) & isnotnull("providerid")
        )
        .groupBy("providerid", "finalgroup")
        .agg(count("*").alias("line_count"), money_sum("paid").alias("paid"))
        .withColumn("paid_share", safe_divide("paid", F.sum("paid").over(by_provider)))
        .withColumn(
            "place", row_number().over(by_provider.orderBy(desc("paid"), "finalgroup"))
        )
        .filter(col("place") <= top_n)
    )
    return with_group_attributes(ranked, group_codes, "group_description").select(
        "providerid",
        "place",
        "finalgroup",
        "group_description",
        "line_count",
        "paid",
        "paid_share",
    )
