"""Predict provisional groups for lines that the licensed grouper has not processed yet.

The grouper is rule-based, so the model is a table of learned rules. The procedure code usually
determines the group. Medical visits are instead grouped by diagnosis, regardless of visit code.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from claimloom.domain import LINE_KEY, NOT_PROCESSED, UNASSIGNED_GROUP
from claimloom.functions.columns import fill_null
from claimloom.models.reporting import report_quality, store_predictions
from claimloom.operators.listings import read_grouped_lines
from claimloom.operators.skew import skew_join
from claimloom.sources.storage import materialize, resolve_output_folder, write_table

_HOLDOUT_START = date(2017, 1, 1)
# A procedure is ambiguous if its most frequent group covers less than this share of its lines.
_CONFIDENCE_THRESHOLD = 0.5


def predict_line_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: date = _HOLDOUT_START,
) -> DataFrame:
    """Learn rules from historical grouper results and predict the groups of holdout lines."""
    output_path = resolve_output_folder(spark, output_dir, "predict_line_group")
    input_columns = (LINE_KEY, "hcpcs", "icddiag1", "fromdate", "finalgroup")
    lines = materialize(read_grouped_lines(spark, data_dir).select(*input_columns))
    before_holdout = fill_null(col("fromdate") < hold_out_from, False)
    has_label = col("finalgroup") != NOT_PROCESSED

    rules = write_table(
        learn_group_rules(lines.filter(before_holdout & has_label)),
        f"{output_path}/model",
    )
    predictions = store_predictions(
        apply_group_rules(lines.filter(~before_holdout), rules), output_path
    )

    def accuracy(column: str) -> Column:
        return avg(col(column).eqNullSafe(col("finalgroup")).cast("int"))

    metrics = predictions.filter(has_label).agg(
        count("*").alias("labelled_lines"),
        accuracy("predicted_group").alias("accuracy"),
        accuracy("procedure_group").alias("baseline_accuracy"),
    )
    report_quality(metrics, output_path)
    return predictions.select(LINE_KEY, "predicted_group")


def learn_group_rules(labelled_lines: DataFrame) -> DataFrame:
    """Return the most frequent group and its `confidence` for each rule `basis` and `value`."""
    counts = materialize(
        labelled_lines.groupBy("hcpcs", "icddiag1", "finalgroup").count()
    )
    procedure_rules = _most_frequent_groups(counts, {"procedure": col("hcpcs")})
    ambiguous_procedures = procedure_rules.filter(
        col("confidence") < _CONFIDENCE_THRESHOLD
    )
    ambiguous_procedures = ambiguous_procedures.select(col("value").alias("hcpcs"))
    visit_counts = skew_join(
        counts, ambiguous_procedures, ["hcpcs"], "left_semi", nulls_equal=True
    )
    return procedure_rules.union(
        _most_frequent_groups(visit_counts, _diagnosis_rule_keys())
    ).union(_most_frequent_groups(counts, {"any": lit("")}))


def apply_group_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted_group` and the procedure-only baseline prediction, `procedure_group`."""
    rule_keys = {"procedure": col("hcpcs"), **_diagnosis_rule_keys()}
    joined = lines
    for basis, join_key in rule_keys.items():
        basis_rules = rules.filter(col("basis") == basis).select(
            "value", struct("confidence", "finalgroup").alias(basis)
        )
        keyed, keyed_input = (
            df.withColumn("value", join_key) for df in (joined, lines)
        )
        joined = skew_join(
            keyed, basis_rules, ["value"], "left", nulls_equal=True, hot_in=keyed_input
        )
    procedure_rule = col("procedure")
    is_ambiguous = procedure_rule["confidence"] < _CONFIDENCE_THRESHOLD
    selected_rule = when(is_ambiguous, greatest(*rule_keys)).otherwise(procedure_rule)
    fallback_group = rules.filter(col("basis") == "any").select("finalgroup").scalar()
    prediction = coalesce(
        selected_rule["finalgroup"], fallback_group, lit(UNASSIGNED_GROUP)
    )
    return joined.select(
        *lines.columns,
        prediction.alias("predicted_group"),
        procedure_rule["finalgroup"].alias("procedure_group"),
    )


def _diagnosis_rule_keys() -> dict[str, Column]:
    return {
        "diagnosis": col("icddiag1"),
        "diagnosis_family": substring("icddiag1", 1, 3),
    }


def _most_frequent_groups(counts: DataFrame, rule_keys: dict[str, Column]) -> DataFrame:
    """Return the top group per key. Confidence divides by total + 1 to penalize low support."""
    key_structs = [
        struct(lit(k).alias("basis"), v.alias("value")) for k, v in rule_keys.items()
    ]
    return (
        counts.select(inline(array(*key_structs)), "finalgroup", "count")
        .groupBy("basis", "value", "finalgroup")
        .agg(F.sum("count").alias("lines"))
        .groupBy("basis", "value")
        .agg(
            min_by("finalgroup", struct(-col("lines"), "finalgroup")).alias(
                "finalgroup"
            ),
            (F.max("lines") / (F.sum("lines") + 1)).alias("confidence"),
        )
    )
