"""Tests for model accuracy on held-out claims."""

from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from claimloom.models.allowed_amount import (
    PriceModel,
    predict_prices,
    predict_allowed_amount,
)
from claimloom.models.billing_anomalies import (
    compute_anomaly_scores,
    score_billing_anomalies,
)
from claimloom.models.claim_refusal import (
    build_claim_features,
    predict_claim_refusal,
    score_refusal,
)
from claimloom.models.line_group import apply_group_rules, predict_line_group
from claimloom.models.member_cost import (
    fit_cost_model,
    build_member_features,
    predict_member_cost,
    aggregate_yearly_utilization,
)
from claimloom.models.provider_peers import cluster_providers
from claimloom.plain_sql import load_statement
from claimloom.sources.tables import read_table, read_tables
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import run_sql
from tests.rows import FIXED_TABLES, answer, line, table, values, write_data_folder

EARLIER_FLAG_SQL = "coalesce(fromdate < DATE '2017-01-01', false) AS earlier"


def query_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality.parquet").first()


def test_line_group_model_outperforms_procedure_mode_baseline(
    spark, large_sample_dir, tmp_path
):
    predictions_df = predict_line_group(spark, large_sample_dir, str(tmp_path))
    lines = query_to_pandas(
        f"""SELECT sequencenumber, coalesce(hcpcs, '(none)') AS hcpcs, finalgroup, {EARLIER_FLAG_SQL}
            FROM ({load_statement("grouped_lines")})""",
        large_sample_dir,
    )
    training = lines[lines.earlier & (lines.finalgroup != "0")]
    holdout = lines[~lines.earlier].merge(
        predictions_df.toPandas(), how="outer", validate="1:1"
    )
    assert len(holdout) == (~lines.earlier).sum()
    assert set(holdout.predicted_group) <= set(training.finalgroup)

    labelled = holdout[holdout.finalgroup != "0"]
    procedure_modes = training.groupby("hcpcs").finalgroup.agg(
        lambda groups: groups.mode().min()
    )
    baseline = (labelled.hcpcs.map(procedure_modes) == labelled.finalgroup).mean()
    accuracy = (labelled.predicted_group == labelled.finalgroup).mean()
    assert accuracy > baseline
    assert quality(spark, tmp_path)[1:] == pytest.approx((accuracy, baseline))

    rules_df = spark.read.parquet(f"{tmp_path}/model")
    rescored_df = apply_group_rules(
        read_table(spark, large_sample_dir, "claim_lines"), rules_df
    )
    assert predictions_df.exceptAll(
        rescored_df.select(*predictions_df.columns)
    ).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_allowed_amount_model_outperforms_procedure_mean_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    predictions_df = predict_allowed_amount(spark, data_dir, str(tmp_path)).drop(
        "allowed"
    )
    lines = query_to_pandas(
        f"""SELECT sequencenumber, coalesce(hcpcs, '(none)') AS hcpcs,
                   allowed::DOUBLE AS allowed, {EARLIER_FLAG_SQL}
            FROM claim_lines""",
        data_dir,
    )
    training = lines[lines.earlier & (lines.allowed > 0)]
    lines_to_score = lines[~lines.earlier | lines.allowed.isna()]
    scored = lines_to_score.merge(
        predictions_df.toPandas(), how="outer", validate="1:1"
    )
    assert (
        len(scored) == len(lines_to_score)
        and np.isfinite(np.log(scored.expected_allowed)).all()
    )

    labelled = scored[scored.allowed > 0]
    procedure_means = labelled.hcpcs.map(training.groupby("hcpcs").allowed.mean())
    error, baseline = (
        np.log(prediction / labelled.allowed).abs().mean()
        for prediction in (
            labelled.expected_allowed,
            procedure_means.fillna(training.allowed.mean()),
        )
    )
    assert error < baseline
    assert quality(spark, tmp_path)[1:] == pytest.approx((error, baseline))

    model = PriceModel.load(spark, f"{tmp_path}/model")
    rescored_df = predict_prices(read_table(spark, data_dir, "claim_lines"), model)
    assert predictions_df.exceptAll(
        rescored_df.select(*predictions_df.columns)
    ).isEmpty()


def test_refusal_model_meets_auc_threshold(spark, large_sample_dir, tmp_path):
    predictions_df = predict_claim_refusal(spark, large_sample_dir, str(tmp_path))
    scores = predictions_df.toPandas()
    assert scores.refusal_score.between(0, 1).all()
    labelled = scores.dropna(subset="refused")
    is_refused = labelled.refused.astype(bool)
    mean_rank = labelled.refusal_score.rank()[is_refused].mean()
    auc = (mean_rank - (is_refused.sum() + 1) / 2) / (~is_refused).sum()
    assert auc >= 0.8
    assert quality(spark, tmp_path).area_under_roc == pytest.approx(auc)

    features_df = build_claim_features(
        *read_tables(spark, large_sample_dir, "claim_lines", "members")
    )
    rescored_df = score_refusal(features_df, PipelineModel.load(f"{tmp_path}/model"))
    expected_df = predictions_df.drop("refused")
    assert expected_df.exceptAll(rescored_df.select(*expected_df.columns)).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_member_cost_model_meets_correlation_and_calibration_thresholds(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    predictions = predict_member_cost(spark, data_dir, str(tmp_path)).toPandas()
    actual = query_to_pandas(
        """SELECT member_id,
                  coalesce(sum(allowed) FILTER (year(fromdate) = 2016), 0) AS cost_2016,
                  coalesce(sum(allowed) FILTER (year(fromdate) = 2017), 0) AS cost_2017
           FROM (SELECT DISTINCT member_id FROM members)
           LEFT JOIN claim_lines USING (member_id)
           GROUP BY member_id""",
        data_dir,
    )
    assert len(actual.merge(predictions)) == len(actual) == len(predictions)
    actual_cost = predictions.cost_2017.astype(float)
    rank_correlation = predictions.predicted_cost.rank().corr(actual_cost.rank())
    predictive_ratio = predictions.predicted_cost.sum() / actual_cost.sum()
    assert rank_correlation >= 0.3 and 0.8 <= predictive_ratio <= 1.2
    assert tuple(quality(spark, tmp_path)) == pytest.approx(
        (rank_correlation, predictive_ratio)
    )


def test_member_cost_ranking_is_robust_to_outlier_member(spark, sample_dir):
    table_names = ("claim_lines", "grouped_claims", "members")
    lines_df, responses_df, members_df = read_tables(spark, sample_dir, *table_names)
    outlier_id = when(
        pmod(xxhash64("claimid"), lit(3)) == 0, members_df.first().member_id
    )
    utilization_df = aggregate_yearly_utilization(
        lines_df.withColumn("member_id", coalesce(outlier_id, "member_id")),
        responses_df,
    )
    model = fit_cost_model(build_member_features(members_df, utilization_df, 2015))
    scored_df = model.transform(build_member_features(members_df, utilization_df, 2016))
    cost_ranks = (
        scored_df.select("predicted_cost", "next_cost").toPandas().astype(float).rank()
    )
    assert cost_ranks.predicted_cost.corr(cost_ranks.next_cost) >= 0.3


def test_member_cost_model_has_no_leakage_from_target_year(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    historical_rows = [
        row
        for row in tables["claim_lines"]
        if (row["fromdate"] or date.min).year < 2017
    ]
    historical_dir = write_data_folder(
        tmp_path, **tables | {"claim_lines": historical_rows}
    )
    full_predictions, history_only_predictions = (
        dict(
            values(predict_member_cost(spark, data_dir), "member_id", "predicted_cost")
        )
        for data_dir in (awkward_dir, historical_dir)
    )
    assert history_only_predictions == pytest.approx(full_predictions)
    assert all(0 <= cost < np.inf for cost in full_predictions.values())


def test_provider_clustering_reduces_within_cluster_variance(spark, large_sample_dir):
    peers = (
        cluster_providers(spark, large_sample_dir).toPandas().set_index("providerid")
    )
    counts = query_to_pandas(
        """SELECT providerid, finalgroupcategory
           FROM claim_lines JOIN procedure_groups USING (hcpcs)""",
        large_sample_dir,
    ).value_counts()
    counts = counts.unstack(fill_value=0).loc[lambda df: df.sum(axis=1) >= 20]
    assert peers.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert peers.peer_group.between(0, 7).all()

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[peers.index]
    residuals = profiles - profiles.groupby(peers.peer_group).transform("mean")
    assert peers.distance.to_numpy() == pytest.approx(np.linalg.norm(residuals, axis=1))
    assert (peers.distance**2).sum() <= 0.75 * np.linalg.norm(
        profiles - profiles.mean()
    ) ** 2


@pytest.mark.parametrize(
    ("reason", "on_line", "on_answer"),
    [
        ("units", {"units": Decimal(3)}, {}),
        ("modifiers", {"modifier": "59"}, {}),
        ("case_mix", {}, {"itemadjustedgroupweight": "3"}),
        ("unbundling", {}, {"itempackagingflag": "1"}),
    ],
)
def test_provider_with_injected_anomaly_is_flagged_for_audit(
    spark, reason, on_line, on_answer
):
    rng = Random(0)
    rows = [line(key, providerid=f"V{key % 30}") for key in range(1200)]
    responses = [answer(key, str(key), "10") for key in range(1200)]
    for row, response in zip(rows, responses):
        row["units"] = Decimal(rng.choice("1112"))
        row["modifier"] = rng.choice([None, None, None, "25"])
        response["itemadjustedgroupweight"] = rng.choice("1112")
        response["itempackagingflag"] = rng.choice("0001")
        if row["providerid"] == "V7":
            row |= on_line
            response |= on_answer
    scores_df = compute_anomaly_scores(
        table(spark, "claim_lines", rows),
        table(spark, "grouped_claims", responses),
        table(spark, "group_codes", FIXED_TABLES["group_codes"]),
    )
    assert scores_df.count() == 30
    assert values(scores_df.where("audit"), "providerid", "main_reason") == [
        ("V7", reason)
    ]


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (predict_line_group, "predicted_group <> '0'"),
        (
            predict_allowed_amount,
            "expected_allowed > 0 AND expected_allowed < double('inf')",
        ),
        (predict_claim_refusal, "refusal_score BETWEEN 0 AND 1"),
        (cluster_providers, "distance BETWEEN 0 AND 2"),
        (
            score_billing_anomalies,
            "anomaly_score >= 0 AND anomaly_score < double('inf')",
        ),
    ],
)
def test_edge_case_rows_produce_valid_scores(large_spark, awkward_dir, job, condition):
    assert values(job(large_spark, awkward_dir).selectExpr(condition).distinct()) == [
        (True,)
    ]
