"""DuckDB statements that state what the labelling jobs return.

They run over views named after the tables and are used by the tests to check
the Spark jobs row by row.  ``LABELLED_SQL`` is the labelled ticket table; the
other statements wrap it with ``labelled_cte``.
"""

from __future__ import annotations

USABLE = "(Resolution_Time_Hours IS NOT NULL AND NOT isnan(Resolution_Time_Hours))"

CATEGORY_MEDIAN_HOURS_SQL = f"""
SELECT Issue_Category,
       count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE {USABLE})::BIGINT AS hours_rows,
       median(Resolution_Time_Hours) FILTER (WHERE {USABLE}) AS median_hours
FROM ticket_history
WHERE Issue_Category IS NOT NULL
GROUP BY Issue_Category
"""


def labelled_sql(
    tickets: str = "ticket_history", history: str = "ticket_history", by: tuple[str, ...] = (), also: tuple[str, ...] = ()
) -> str:
    """``tickets`` labelled with the category medians of ``history``, taken per value of ``by``.

    The columns ``also`` come through besides those of a ticket.
    """
    keys = (*by, "Issue_Category")
    return f"""
WITH base AS (
    SELECT *, row_number() OVER () AS _rid FROM {tickets}
),
scores AS (
    SELECT b._rid,
        coalesce(sum(l.weight) FILTER (WHERE l.kind IN ('urgency', 'trivial')
            AND contains(lower(coalesce(b.Ticket_Subject, '')), l.phrase)), 0)::DOUBLE AS kw_sub,
        coalesce(sum(l.weight) FILTER (WHERE l.kind IN ('urgency', 'trivial')
            AND contains(lower(coalesce(b.Ticket_Description, '')), l.phrase)), 0)::DOUBLE AS kw_desc,
        list(l.phrase ORDER BY l.position) FILTER (WHERE l.kind = 'urgency'
            AND contains(lower(coalesce(b.Ticket_Subject, '') || ' ' || coalesce(b.Ticket_Description, '')),
                         l.phrase)) AS urg,
        list(l.phrase ORDER BY l.position) FILTER (WHERE l.kind = 'escalation'
            AND contains(lower(coalesce(b.Ticket_Subject, '') || ' ' || coalesce(b.Ticket_Description, '')),
                         l.phrase)) AS esc
    FROM base b CROSS JOIN severity_lexicon l
    GROUP BY b._rid
),
med AS (
    SELECT {', '.join(keys)}, median(Resolution_Time_Hours) FILTER (WHERE {USABLE}) AS median_hours
    FROM {history} WHERE Issue_Category IS NOT NULL GROUP BY ALL
),
step1 AS (
    SELECT b.*, s.kw_sub, s.kw_desc,
        s.kw_sub * CAST(0.7 AS DOUBLE) + s.kw_desc * CAST(0.3 AS DOUBLE) AS kw_total,
        CASE WHEN b.Issue_Category IS NULL THEN CAST(30.0 AS DOUBLE)
             WHEN m.Issue_Category IS NULL THEN CAST(30.0 AS DOUBLE)
             ELSE m.median_hours END AS baseline_hours,
        coalesce(p.ordinal, 1)::INTEGER AS assigned_severity,
        coalesce(list_slice(s.urg, 1, 3), []::VARCHAR[]) AS matched_urgency,
        coalesce(list_slice(s.esc, 1, 2), []::VARCHAR[]) AS matched_esc
    FROM base b
    JOIN scores s ON s._rid = b._rid
    LEFT JOIN med m ON {' AND '.join(f'm.{k} = b.{k}' for k in keys)}
    LEFT JOIN priority_scale p ON p.priority = b.Priority_Level
),
step2 AS (
    SELECT *,
        CASE WHEN kw_total >= 3.0 THEN 3 WHEN kw_total >= 1.4 THEN 2 WHEN kw_total >= 0 THEN 1 ELSE 0 END
            AS text_sev,
        CASE WHEN Resolution_Time_Hours IS NULL OR isnan(Resolution_Time_Hours) OR baseline_hours IS NULL
             THEN NULL
             ELSE Resolution_Time_Hours / (baseline_hours + CAST(1e-6 AS DOUBLE)) END AS ratio
    FROM step1
),
step3 AS (
    SELECT *,
        CASE WHEN ratio <= 0.4 THEN 3 WHEN ratio <= 0.8 THEN 2 WHEN ratio <= 1.5 THEN 1 ELSE 0 END AS rt_sev
    FROM step2
),
step4 AS (
    SELECT *,
        greatest(0, least(3, round_even(CAST(0.6 AS DOUBLE) * text_sev + CAST(0.4 AS DOUBLE) * rt_sev, 0)))
            ::INTEGER AS inferred_severity
    FROM step3
),
step5 AS (
    SELECT *, (inferred_severity - assigned_severity)::INTEGER AS severity_delta FROM step4
)
SELECT Ticket_ID, Ticket_Subject, Ticket_Description, Issue_Category, Priority_Level, Ticket_Channel,
       Resolution_Time_Hours, Satisfaction_Score, Customer_Email, Customer_Name, Submission_Date,
       Assigned_Agent, kw_sub, kw_desc, kw_total, text_sev::INTEGER AS text_sev, rt_sev::INTEGER AS rt_sev,
       inferred_severity, assigned_severity, severity_delta,
       CASE WHEN abs(severity_delta) >= 2 OR (abs(severity_delta) = 1 AND text_sev = rt_sev)
            THEN 1 ELSE 0 END::INTEGER AS mismatch_label,
       matched_urgency, matched_esc,
       CASE WHEN text_sev = rt_sev THEN 1 ELSE 0 END::INTEGER AS signal_agreement_pair,
       baseline_hours, ratio{''.join(f', {c}' for c in also)}
FROM step5
"""


LABELLED_SQL = labelled_sql()


def labelled_cte(body: str) -> str:
    """Prefix ``body`` with the labelled table as a common table expression."""
    return f"WITH labelled AS ({LABELLED_SQL})\n{body}"


PSEUDO_LABELS_SQL = labelled_cte(
    "SELECT * EXCLUDE (baseline_hours, ratio) FROM labelled"
)

KEYWORD_SCORES_SQL = labelled_cte(
    "SELECT Ticket_ID, Ticket_Subject, Ticket_Description, kw_sub, kw_desc, kw_total, text_sev FROM labelled"
)

RESOLUTION_SEVERITY_SQL = labelled_cte(
    "SELECT Ticket_ID, Issue_Category, Resolution_Time_Hours, baseline_hours, ratio, rt_sev FROM labelled"
)

MATCHED_PHRASES_SQL = labelled_cte("SELECT Ticket_ID, matched_urgency, matched_esc FROM labelled")

ABLATION_LABELS_SQL = labelled_cte(
    """
SELECT Ticket_ID, variant, inferred, delta,
       CASE WHEN abs(delta) >= 2 OR (abs(delta) = 1 AND agree) THEN 1 ELSE 0 END::INTEGER AS label
FROM (
    SELECT Ticket_ID, v.variant, v.inferred::INTEGER AS inferred,
           (v.inferred - assigned_severity)::INTEGER AS delta, v.agree
    FROM labelled, LATERAL (VALUES
        ('text_only', text_sev, text_sev = 1),
        ('time_only', rt_sev, rt_sev = 1),
        ('fused', inferred_severity, text_sev = rt_sev)) AS v(variant, inferred, agree)
)
"""
)

FUSION_WEIGHT_SWEEP_SQL = labelled_cte(
    """
SELECT text_weight, count(*)::BIGINT AS tickets,
       sum(label)::BIGINT AS mismatches,
       sum(label)::DOUBLE / count(*) AS mismatch_rate,
       avg(CASE WHEN inf = assigned_severity THEN 1.0 ELSE 0.0 END)::DOUBLE AS agreement_with_assigned
FROM (
    SELECT text_weight, assigned_severity, inf,
           CASE WHEN abs(inf - assigned_severity) >= 2
                  OR (abs(inf - assigned_severity) = 1 AND text_sev = rt_sev) THEN 1 ELSE 0 END AS label
    FROM (
        SELECT l.text_sev, l.rt_sev, l.assigned_severity, w.text_weight,
               greatest(0, least(3, round_even(w.text_weight * l.text_sev
                   + (CAST(1.0 AS DOUBLE) - w.text_weight) * l.rt_sev, 0)))::INTEGER AS inf
        FROM labelled l
        CROSS JOIN (SELECT unnest([0.50, 0.55, 0.60, 0.65]::DOUBLE[]) AS text_weight) w
    )
)
GROUP BY text_weight
"""
)

CATEGORY_DRIFT_SQL = """
WITH history AS (
    SELECT Issue_Category, date_trunc('month', Submission_Date)::DATE AS month,
        CASE WHEN NOT isnan(Resolution_Time_Hours) THEN Resolution_Time_Hours END AS hours
    FROM ticket_history WHERE Issue_Category IS NOT NULL
), overall AS (
    SELECT Issue_Category, quantile_cont(hours, 0.5) AS history_median_hours FROM history GROUP BY Issue_Category
)
SELECT Issue_Category, month, count(*) AS tickets, count(hours) AS hours_rows, quantile_cont(hours, 0.5) AS median_hours,
    any_value(history_median_hours) AS history_median_hours,
    quantile_cont(hours, 0.5) / nullif(any_value(history_median_hours), 0) AS ratio
FROM history JOIN overall USING (Issue_Category) WHERE month IS NOT NULL GROUP BY Issue_Category, month
"""
