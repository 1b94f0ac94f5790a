"""Registry of the jobs that run on a data directory, indexed by category and by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimloom.models import (
    allowed_amount,
    billing_anomalies,
    claim_refusal,
    line_group,
    member_cost,
    provider_peers,
)
from claimloom.plans.answers import line_groups, unpacking, versions
from claimloom.plans.corrections import (
    final_lines,
    line_changes,
    replacements,
    reversals,
)
from claimloom.plans.grouping import (
    failures,
    ingest,
    own_claims,
    regroup,
    resume,
    submitted,
)
from claimloom.plans.integrity import duplicates, prices, sampling, stays
from claimloom.plans.members import episodes, use
from claimloom.plans.patterns import combinations
from claimloom.plans.preparation import batches, diagnoses, requests
from claimloom.plans.providers import profiles, ties
from claimloom.plans.quality import answers, codes, formats, lines
from claimloom.plans.spend import benchmarks, groups, rates, trends
from claimloom.streaming import answers as answer_streams
from claimloom.streaming import grouping, latency
from claimloom.streaming import lines as line_streams

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Grouping": (
        own_claims.group_claim_lines,
        own_claims.group_claims_licensed,
        own_claims.group_claims_in_pieces,
        submitted.group_submitted_claims,
        submitted.group_claims_custom_output,
        resume.group_in_batches,
        regroup.regroup_changed_claims,
        ingest.ingest_grouper_records,
        failures.grouper_error_logs,
        failures.isolate_failing_claims,
        failures.check_echoed_fields,
    ),
    "Preparation": (
        requests.prepare_claims,
        requests.conform_to_schema,
        requests.export_request_files,
        requests.unpack_submitted_lines,
        batches.plan_grouper_batches,
        batches.split_oversize_claims,
        diagnoses.aligned_diagnoses,
    ),
    "Answers": (
        unpacking.decode_grouper_records,
        unpacking.unpack_claim_items,
        unpacking.unpack_visits,
        line_groups.latest_line_groups,
        line_groups.line_group_history,
        line_groups.upsert_line_groups,
        versions.diff_grouper_runs,
        versions.version_shift,
    ),
    "Quality": (
        lines.validate_claim_lines,
        lines.header_conflicts,
        lines.poa_value_audit,
        formats.parse_layouts,
        formats.layout_violations,
        formats.required_field_nulls,
        answers.list_length_violations,
        answers.payment_balance,
        answers.edit_code_counts,
        answers.reconcile_lines,
        codes.lookup_misses,
        codes.unassigned_procedures,
    ),
    "Corrections": (
        line_changes.apply_line_changes,
        line_changes.restate_service_months,
        replacements.resolve_replacement_chains,
        reversals.match_reversals,
        final_lines.final_claim_lines,
    ),
    "Payment integrity": (
        duplicates.duplicate_lines,
        duplicates.near_duplicate_claims,
        stays.services_during_stays,
        prices.price_outliers,
        sampling.audit_sample,
    ),
    "Spend": (
        groups.spend_by_group_rollup,
        groups.reprice_claims,
        rates.budget_neutral_rates,
        rates.site_of_service_costs,
        trends.service_line_trend,
        trends.price_volume_mix,
        trends.claim_lag_triangle,
        trends.estimate_unreported_paid,
        benchmarks.approx_allowed_quantiles,
        benchmarks.calibrate_group_weights,
        benchmarks.trimmed_group_costs,
    ),
    "Providers": (
        profiles.provider_case_mix,
        profiles.provider_price_index,
        profiles.top_groups_per_provider,
        ties.provider_networks,
        ties.providers_sharing_patients,
    ),
    "Members": (
        use.use_by_age_and_sex,
        use.member_year_profile,
        use.cost_concentration,
        use.approx_members_per_group,
        episodes.care_episodes,
        episodes.returns_after_procedure,
    ),
    "Patterns": (
        combinations.group_pairs,
        combinations.procedure_bundles,
        combinations.frequent_diagnosis_procedures,
    ),
    "Models": (
        line_group.predict_line_group,
        claim_refusal.predict_claim_refusal,
        member_cost.predict_member_cost,
        allowed_amount.predict_allowed_amount,
        provider_peers.cluster_providers,
        billing_anomalies.score_billing_anomalies,
    ),
    "Streams": (
        grouping.stream_group_claims,
        line_streams.stream_claim_assembly,
        line_streams.stream_line_changes,
        line_streams.stream_upload_sessions,
        answer_streams.stream_group_totals,
        answer_streams.stream_refusal_alerts,
        latency.stream_answer_latency,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]
