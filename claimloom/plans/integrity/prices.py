"""Detection of high unit price outliers per procedure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimloom.domain import LINE_KEY
from claimloom.functions.columns import MONEY_TYPE
from claimloom.operators.quantiles import exact_quantiles
from claimloom.operators.skew import join_summary
from claimloom.sources.tables import read_table

_QUARTILES = {"lower_quartile": 25, "median_price": 50, "upper_quartile": 75}


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines whose allowed amount per unit is unusually high for their procedure."""
    return detect_overpriced_lines(read_table(spark, data_dir, "claim_lines"))


def detect_overpriced_lines(
    lines: DataFrame, min_lines: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return lines whose unit price exceeds Q3 + `iqr_multiplier` * IQR for their procedure."""
    unit_price = (col("allowed") / col("units")).cast(MONEY_TYPE).alias("unit_price")
    is_valid = isnotnull("hcpcs") & (col("allowed") > 0) & (col("units") > 0)
    priced_lines = lines.filter(is_valid).select(
        LINE_KEY, "providerid", "hcpcs", unit_price
    )
    quartiles = exact_quantiles(priced_lines, ["hcpcs"], "unit_price", _QUARTILES)
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        join_summary(
            priced_lines, quartiles.filter(col("row_count") >= min_lines), ["hcpcs"]
        )
        .filter(col("unit_price") > q3 + iqr_multiplier * (q3 - q1))
        .select(*priced_lines.columns, *_QUARTILES)
    )
