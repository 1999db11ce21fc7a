"""DuckDB statements that state what the report jobs return."""

from __future__ import annotations

from triagelens.operators.labeling_sql import CATEGORY_MEDIAN_HOURS_SQL, USABLE, labelled_cte

PRIORITY_DISTRIBUTION_SQL = """
SELECT Priority_Level, count(*)::BIGINT AS tickets
FROM ticket_history WHERE Priority_Level IS NOT NULL GROUP BY Priority_Level
"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT Issue_Category, count(*)::BIGINT AS tickets
FROM ticket_history WHERE Issue_Category IS NOT NULL GROUP BY Issue_Category
"""

RESOLUTION_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS n,
       avg(Resolution_Time_Hours) AS mean,
       stddev_samp(Resolution_Time_Hours) AS std,
       min(Resolution_Time_Hours) AS min,
       quantile_cont(Resolution_Time_Hours, 0.25) AS p25,
       quantile_cont(Resolution_Time_Hours, 0.5) AS p50,
       quantile_cont(Resolution_Time_Hours, 0.75) AS p75,
       max(Resolution_Time_Hours) AS max
FROM ticket_history WHERE {USABLE}
"""

MEDIAN_HOURS_BY_PRIORITY_SQL = f"""
SELECT Priority_Level, median(Resolution_Time_Hours) FILTER (WHERE {USABLE}) AS median_hours
FROM ticket_history WHERE Priority_Level IS NOT NULL GROUP BY Priority_Level
"""

SIGNAL_DISTRIBUTION_SQL = labelled_cte(
    """
SELECT signal, band, count(*)::BIGINT AS tickets FROM (
    SELECT 'text_sev' AS signal, text_sev AS band FROM labelled
    UNION ALL SELECT 'rt_sev', rt_sev FROM labelled
) GROUP BY signal, band
"""
)

SIGNAL_AGREEMENT_SQL = labelled_cte(
    """
SELECT count(*)::BIGINT AS tickets, coalesce(sum(signal_agreement_pair), 0)::BIGINT AS agreeing,
       round(sum(signal_agreement_pair)::DOUBLE / count(*), 4) AS signal_agreement_pairwise
FROM labelled
"""
)

LABEL_SUMMARY_SQL = labelled_cte(
    """
SELECT count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE mismatch_label = 1)::BIGINT AS mismatches,
       (count(*) FILTER (WHERE mismatch_label = 1))::DOUBLE / count(*) AS mismatch_rate,
       count(*) FILTER (WHERE severity_delta > 0)::BIGINT AS positive_deltas,
       count(*) FILTER (WHERE severity_delta < 0)::BIGINT AS negative_deltas
FROM labelled
"""
)

DELTA_DISTRIBUTION_SQL = labelled_cte(
    "SELECT severity_delta, count(*)::BIGINT AS tickets FROM labelled GROUP BY severity_delta"
)

_CROSSTAB = """
SELECT p.Priority_Level, n.inferred_name,
       count(l.Priority_Level)::BIGINT AS tickets
FROM (SELECT DISTINCT Priority_Level FROM src) p
CROSS JOIN (SELECT priority AS inferred_name, ordinal FROM priority_scale) n
LEFT JOIN src l ON l.Priority_Level = p.Priority_Level AND l.inferred_severity = n.ordinal
GROUP BY p.Priority_Level, n.inferred_name
"""

PRIORITY_CROSSTAB_SQL = labelled_cte(
    ", src AS (SELECT * FROM labelled WHERE Priority_Level IS NOT NULL)\n" + _CROSSTAB
)

FLAGGED_CROSSTAB_SQL = labelled_cte(
    ", src AS (SELECT * FROM labelled WHERE Priority_Level IS NOT NULL AND mismatch_label = 1)\n" + _CROSSTAB
)

AUDIT_KPIS_SQL = labelled_cte(
    """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE mismatch_label = 1)::BIGINT AS flagged,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * (count(*) FILTER (WHERE mismatch_label = 1)) / count(*) END::DOUBLE AS flagged_pct,
       count(*) FILTER (WHERE mismatch_label = 1 AND inferred_severity > assigned_severity)::BIGINT
           AS hidden_crises,
       count(*) FILTER (WHERE mismatch_label = 1 AND NOT inferred_severity > assigned_severity)::BIGINT
           AS false_alarms
FROM labelled
"""
)

MISMATCH_TYPE_SHARE_SQL = labelled_cte(
    """
SELECT mismatch_type, count(*)::BIGINT AS tickets,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT CASE WHEN inferred_severity > assigned_severity THEN 'Hidden Crisis' ELSE 'False Alarm' END
             AS mismatch_type FROM labelled WHERE mismatch_label = 1)
GROUP BY mismatch_type
"""
)

_RATES = """
       count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE mismatch_label = 1)::BIGINT AS flagged,
       count(*) FILTER (WHERE mismatch_label = 1 AND inferred_severity > assigned_severity)::BIGINT
           AS hidden_crises,
       count(*) FILTER (WHERE mismatch_label = 1 AND NOT inferred_severity > assigned_severity)::BIGINT
           AS false_alarms,
       (count(*) FILTER (WHERE mismatch_label = 1))::DOUBLE / count(*) AS flagged_rate"""

AGENT_MISMATCH_RATE_SQL = labelled_cte(
    f"SELECT Assigned_Agent, {_RATES}\nFROM labelled GROUP BY Assigned_Agent"
)

CUSTOMER_MISMATCH_RATE_SQL = labelled_cte(
    f"""
SELECT ce AS customer_email, {_RATES}
FROM (SELECT mismatch_label, inferred_severity, assigned_severity,
             lower(regexp_replace(Customer_Email, '^\\s+|\\s+$', '', 'g')) AS ce FROM labelled)
WHERE ce IS NOT NULL GROUP BY ce
"""
)

MONTHLY_MISMATCH_TREND_SQL = labelled_cte(
    f"""
SELECT CAST(date_trunc('month', Submission_Date) AS DATE) AS month, {_RATES}
FROM labelled WHERE Submission_Date IS NOT NULL GROUP BY 1
"""
)

CHANNEL_MISMATCH_RATE_SQL = labelled_cte(
    f"""
SELECT Ticket_Channel, {_RATES},
       avg(severity_delta) FILTER (WHERE mismatch_label = 1)::DOUBLE AS mean_delta_flagged
FROM labelled WHERE Ticket_Channel IS NOT NULL GROUP BY Ticket_Channel
"""
)

CATEGORY_MISMATCH_RATE_SQL = labelled_cte(
    f"""
, med AS ({CATEGORY_MEDIAN_HOURS_SQL})
SELECT l.Issue_Category, any_value(m.median_hours) AS median_hours,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE mismatch_label = 1)::BIGINT AS mismatches,
       100.0 * (count(*) FILTER (WHERE mismatch_label = 1)) / count(*) AS mismatch_pct
FROM labelled l JOIN med m ON m.Issue_Category = l.Issue_Category
GROUP BY l.Issue_Category
"""
)

DELTA_HEATMAP_SQL = labelled_cte(
    """
SELECT Issue_Category, Ticket_Channel, count(*)::BIGINT AS flagged, avg(severity_delta)::DOUBLE AS mean_delta
FROM labelled
WHERE mismatch_label = 1 AND Issue_Category IS NOT NULL AND Ticket_Channel IS NOT NULL
GROUP BY Issue_Category, Ticket_Channel
"""
)

ASSIGNED_AGREEMENT_SQL = labelled_cte(
    """
SELECT count(*)::BIGINT AS tickets,
       avg(CASE WHEN text_sev = assigned_severity THEN 1.0 ELSE 0.0 END)::DOUBLE AS text_agreement,
       avg(CASE WHEN rt_sev = assigned_severity THEN 1.0 ELSE 0.0 END)::DOUBLE AS time_agreement,
       avg(CASE WHEN inferred_severity = assigned_severity THEN 1.0 ELSE 0.0 END)::DOUBLE AS fused_agreement
FROM labelled
"""
)
