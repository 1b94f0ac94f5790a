"""Model for the probability that the grouper refuses a claim."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull

from claimloom.domain import CLAIM_KEY, LINE_KEY
from claimloom.functions.columns import fill_null
from claimloom.functions.dates import age_in_years
from claimloom.functions.lines import is_processed
from claimloom.functions.lists import is_null_or_empty
from claimloom.models.metrics import area_under_roc
from claimloom.models.reporting import report_quality, store_predictions
from claimloom.operators.listings import with_latest_listing
from claimloom.operators.rollup import first_line_struct
from claimloom.operators.skew import skew_join
from claimloom.sources.storage import materialize, resolve_output_folder
from claimloom.sources.tables import read_tables

_HOLDOUT_START = datetime(2017, 1, 1, tzinfo=UTC)

_CATEGORICAL_COLUMNS = ("providerid", "billtype", "dischargestatus", "icdversion")
_MAX_PLAUSIBLE_AGE = 120
_MAX_PLAUSIBLE_DAYS = 366
# Feature hashing keeps the model size independent of the number of providers.
_NUM_HASH_FEATURES = 2**14


def predict_claim_refusal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_from: datetime = _HOLDOUT_START,
) -> DataFrame:
    """Score holdout claims for refusal risk so they can be corrected before submission."""
    output_path = resolve_output_folder(spark, output_dir, "predict_claim_refusal")
    table_names = ("claim_lines", "members", "grouped_claims")
    lines, members, grouped_claims = read_tables(spark, data_dir, *table_names)
    features = build_claim_features(lines, members)
    with_status = with_latest_listing(
        features, grouped_claims, {}, ["claimprocessedflag"]
    )
    claims = materialize(
        with_status.select(*features.columns, (~is_processed()).alias("refused"))
    )
    before_holdout = col("received_at") < hold_out_from

    fit_refusal_model(claims.filter(before_holdout & isnotnull("refused"))).save(
        f"{output_path}/model"
    )
    scored = score_refusal(
        claims.filter(~before_holdout), PipelineModel.load(f"{output_path}/model")
    )
    predictions = store_predictions(
        scored.select(*CLAIM_KEY, "refused", "refusal_score"), output_path
    )
    report_quality(area_under_roc(predictions, "refusal_score", "refused"), output_path)
    return predictions


def build_claim_features(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Build one row per claim with its first line's codes and flags for possible refusal causes."""
    claims = lines.groupBy(*CLAIM_KEY).agg(
        first_line_struct("received_at", "icddiag1", *_CATEGORICAL_COLUMNS).alias(
            "first"
        ),
        F.min("claim_fromdate").alias("admitted"),
        F.max("claim_todate").alias("discharged"),
        F.min("fromdate").alias("first_service"),
        F.max("fromdate").alias("last_service"),
    )
    demographics = members.select("member_id", "gender", "dob").distinct()
    joined = skew_join(
        claims.select("*", "first.*"), demographics, ["member_id"], "left", hot_in=lines
    )
    defects = [
        fill_null(flag, False).cast("double").alias(name)
        for name, flag in _defect_flags().items()
    ]
    return joined.select(
        *CLAIM_KEY, LINE_KEY, "received_at", "gender", *_CATEGORICAL_COLUMNS, *defects
    )


def fit_refusal_model(claims: DataFrame) -> PipelineModel:
    """Fit a logistic regression on `build_claim_features` output with a non-null `refused` label.

    One dummy row with null features is added per class so the fit succeeds on any training set.
    """
    dummy_rows = claims.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias("label")
    )
    labelled = claims.withColumn("label", col("refused").cast("long"))
    hasher = FeatureHasher(
        inputCols=["gender", *_CATEGORICAL_COLUMNS, *_defect_flags()],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(regParam=0.003, elasticNetParam=0.5, maxIter=20)
    train_df = labelled.unionByName(dummy_rows, allowMissingColumns=True)
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def score_refusal(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted probability `refusal_score` to the output of `build_claim_features`."""
    score = vector_to_array(col("probability"))[1].alias("refusal_score")
    return model.transform(claims).select(*claims.columns, score)


def _defect_flags() -> dict[str, Column]:
    admit_date = col("admitted")
    discharge_date = col("discharged")
    return {
        "no_diagnosis": is_null_or_empty("icddiag1"),
        "no_birthdate": isnull("dob"),
        "no_admit_date": admit_date.isNull(),
        "no_discharge_date": discharge_date.isNull(),
        "reversed_dates": admit_date > discharge_date,
        "overlong": datediff(discharge_date, admit_date) > _MAX_PLAUSIBLE_DAYS,
        "before_birth": admit_date < col("dob"),
        "implausible_age": age_in_years(admit_date, "dob") > _MAX_PLAUSIBLE_AGE,
        "early_service": col("first_service") < admit_date,
        "late_service": col("last_service") > discharge_date,
    }
