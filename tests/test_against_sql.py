"""Every job with an exact definition is compared with a DuckDB statement
over the same tables, on the smallest table set and on the odd set (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck_for

from triagelens.operators import features_sql, labeling_sql, lexicon_sql, reports_sql, sampling_sql, uploads_sql
from triagelens.plans import jobs
from triagelens.streaming import arrivals_sql

CASES = {
    "category_mismatch_rate": (jobs.category_mismatch_rate, reports_sql.CATEGORY_MISMATCH_RATE_SQL),
    "delta_heatmap": (jobs.delta_heatmap, reports_sql.DELTA_HEATMAP_SQL),
    "flagged_crosstab": (jobs.flagged_crosstab, reports_sql.FLAGGED_CROSSTAB_SQL),
    "assigned_agreement": (jobs.assigned_agreement, reports_sql.ASSIGNED_AGREEMENT_SQL),
    "agent_mismatch_rate": (jobs.agent_mismatch_rate, reports_sql.AGENT_MISMATCH_RATE_SQL),
    "customer_mismatch_rate": (jobs.customer_mismatch_rate, reports_sql.CUSTOMER_MISMATCH_RATE_SQL),
    "monthly_mismatch_trend": (jobs.monthly_mismatch_trend, reports_sql.MONTHLY_MISMATCH_TREND_SQL),
    "channel_mismatch_rate": (jobs.channel_mismatch_rate, reports_sql.CHANNEL_MISMATCH_RATE_SQL),
    "ticket_pseudo_labels": (jobs.ticket_pseudo_labels, labeling_sql.PSEUDO_LABELS_SQL),
    "keyword_scores": (jobs.keyword_scores, labeling_sql.KEYWORD_SCORES_SQL),
    "category_median_hours": (jobs.category_median_hours, labeling_sql.CATEGORY_MEDIAN_HOURS_SQL),
    "category_drift": (jobs.category_drift, labeling_sql.CATEGORY_DRIFT_SQL),
    "resolution_severity": (jobs.resolution_severity, labeling_sql.RESOLUTION_SEVERITY_SQL),
    "matched_phrases": (jobs.matched_phrases, labeling_sql.MATCHED_PHRASES_SQL),
    "ablation_labels": (jobs.ablation_labels, labeling_sql.ABLATION_LABELS_SQL),
    "fusion_weight_sweep": (jobs.fusion_weight_sweep, labeling_sql.FUSION_WEIGHT_SWEEP_SQL),
    "signal_agreement": (jobs.signal_agreement, reports_sql.SIGNAL_AGREEMENT_SQL),
    "priority_distribution": (jobs.priority_distribution, reports_sql.PRIORITY_DISTRIBUTION_SQL),
    "category_distribution": (jobs.category_distribution, reports_sql.CATEGORY_DISTRIBUTION_SQL),
    "resolution_summary": (jobs.resolution_summary, reports_sql.RESOLUTION_SUMMARY_SQL),
    "median_hours_by_priority": (jobs.median_hours_by_priority, reports_sql.MEDIAN_HOURS_BY_PRIORITY_SQL),
    "signal_distribution": (jobs.signal_distribution, reports_sql.SIGNAL_DISTRIBUTION_SQL),
    "label_summary": (jobs.label_summary, reports_sql.LABEL_SUMMARY_SQL),
    "delta_distribution": (jobs.delta_distribution, reports_sql.DELTA_DISTRIBUTION_SQL),
    "priority_crosstab": (jobs.priority_crosstab, reports_sql.PRIORITY_CROSSTAB_SQL),
    "audit_kpis": (jobs.audit_kpis, reports_sql.AUDIT_KPIS_SQL),
    "mismatch_type_share": (jobs.mismatch_type_share, reports_sql.MISMATCH_TYPE_SHARE_SQL),
    "metadata_weights": (jobs.metadata_weights, features_sql.METADATA_WEIGHTS_SQL),
    "categorical_codes": (jobs.categorical_codes, features_sql.CATEGORICAL_CODES_SQL),
    "word_ngrams": (jobs.word_ngrams, features_sql.WORD_NGRAMS_SQL),
    "tfidf_vocabulary": (jobs.tfidf_vocabulary, features_sql.TFIDF_VOCABULARY_SQL),
    "tfidf_subject": (jobs.tfidf_subject, features_sql.TFIDF_SUBJECT_SQL),
    "tfidf_description": (jobs.tfidf_description, features_sql.TFIDF_DESCRIPTION_SQL),
    "structured_features": (jobs.structured_features, features_sql.STRUCTURED_FEATURES_SQL),
    "standard_scale": (jobs.standard_scale, features_sql.STANDARD_SCALE_SQL),
    "class_balance": (jobs.class_balance, sampling_sql.CLASS_BALANCE_SQL),
    "upload_conform": (jobs.upload_conform, uploads_sql.UPLOAD_CONFORM_SQL),
    "labelled_ticket_store": (jobs.labelled_ticket_store, labeling_sql.PSEUDO_LABELS_SQL),
    "ticket_version_history": (jobs.ticket_version_history, uploads_sql.TICKET_VERSION_HISTORY_SQL),
    "lexicon_gaps": (jobs.lexicon_gaps, lexicon_sql.LEXICON_GAPS_SQL),
    "agent_fatigue_curve": (jobs.agent_fatigue_curve, arrivals_sql.AGENT_FATIGUE_CURVE_SQL),
    "arrival_dedup_stream": (jobs.arrival_dedup_stream, arrivals_sql.FIRST_RECEIVED_SQL),
}

TABLE_SETS = ("sf0.001", "odd")


def _table_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {name}")
    return path


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, table_set):
    source = _table_dir(table_set)
    job, sql = CASES[name]
    assert_same_rows(job(spark, source), duck_for(source), sql, digits=6)
