"""DuckDB statements that state what the feature jobs return."""

from __future__ import annotations

from triagelens.operators.labeling_sql import labelled_cte

_TOKENS = r"regexp_extract_all(lower(coalesce({col}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"


def word_terms(col: str) -> str:
    tokens = _TOKENS.format(col=col)
    return (
        f"list_concat({tokens}, list_transform(range(1, len({tokens})), "
        f"lambda i: {tokens}[i] || ' ' || {tokens}[i + 1]))"
    )


_FIELD_TERMS = f"""
WITH base AS (SELECT row_number() OVER () AS rid, * FROM ticket_history),
terms AS (
    SELECT rid, 'subject' AS field, unnest({word_terms('Ticket_Subject')}) AS term FROM base
    UNION ALL
    SELECT rid, 'description' AS field, unnest({word_terms('Ticket_Description')}) AS term FROM base
),
per_doc AS (SELECT rid, field, term, count(*) AS tf FROM terms GROUP BY ALL)
"""

WORD_NGRAMS_SQL = (
    _FIELD_TERMS
    + """SELECT field, term, count(*)::BIGINT AS doc_count, sum(tf)::BIGINT AS term_count
FROM per_doc GROUP BY field, term"""
)

_VOCAB = """
, ngrams AS (SELECT field, term, count(*)::BIGINT AS doc_count, sum(tf)::BIGINT AS term_count
             FROM per_doc GROUP BY field, term),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY term_count DESC, term) AS r
    FROM ngrams WHERE doc_count >= 2
),
vocab AS (
    SELECT field, term, (row_number() OVER (PARTITION BY field ORDER BY term) - 1)::INTEGER AS term_index,
           doc_count, term_count,
           ln((1.0 + (SELECT count(*) FROM ticket_history)) / (1.0 + doc_count)) + 1.0 AS idf
    FROM ranked WHERE (field = 'subject' AND r <= 300) OR (field = 'description' AND r <= 400)
)
"""

TFIDF_VOCABULARY_SQL = _FIELD_TERMS + _VOCAB + "SELECT * FROM vocab"


def _tfidf_sql(field: str, sublinear: bool) -> str:
    tf = "(1.0 + ln(p.tf))" if sublinear else "p.tf"
    return (
        _FIELD_TERMS
        + _VOCAB
        + f"""
, w AS (
    SELECT p.rid, v.term_index, {tf} * v.idf AS weight
    FROM per_doc p JOIN vocab v ON v.field = p.field AND v.term = p.term
    WHERE p.field = '{field}'
), normed AS (
    SELECT rid, term_index, weight / sqrt(sum(weight * weight) OVER (PARTITION BY rid)) AS value FROM w
), lists AS (
    SELECT rid, list(term_index ORDER BY term_index) AS indices, list(value ORDER BY term_index) AS "values"
    FROM normed GROUP BY rid
)
SELECT b.Ticket_ID, coalesce(l.indices, []::INTEGER[]) AS indices, coalesce(l."values", []::DOUBLE[]) AS "values"
FROM base b LEFT JOIN lists l ON l.rid = b.rid"""
    )


TFIDF_SUBJECT_SQL = _tfidf_sql("subject", False)
TFIDF_DESCRIPTION_SQL = _tfidf_sql("description", True)

_CODES = """
codes AS (
    SELECT col AS "column", value, (row_number() OVER (PARTITION BY col ORDER BY value) - 1)::INTEGER AS code
    FROM (
        SELECT DISTINCT 'Issue_Category' AS col, coalesce(Issue_Category, 'Unknown') AS value FROM ticket_history
        UNION SELECT DISTINCT 'Ticket_Channel', coalesce(Ticket_Channel, 'Unknown') FROM ticket_history
    )
)"""

CATEGORICAL_CODES_SQL = f"WITH {_CODES}\nSELECT * FROM codes"

METADATA_WEIGHTS_SQL = """
SELECT t.Ticket_ID, t.Issue_Category, t.Ticket_Channel,
       coalesce(c.baseline_severity, 1)::DOUBLE AS category_baseline,
       coalesce(w.weight, 1.0)::DOUBLE AS channel_weight
FROM ticket_history t
LEFT JOIN category_weights c ON c.category = t.Issue_Category
LEFT JOIN channel_weights w ON w.channel = t.Ticket_Channel
"""

_STRUCTURED = f""", {_CODES},
structured AS (
    SELECT l.Ticket_ID,
           l.Resolution_Time_Hours::DOUBLE AS Resolution_Time_Hours,
           l.Satisfaction_Score::DOUBLE AS Satisfaction_Score,
           l.assigned_severity::DOUBLE AS assigned_severity,
           cc.code::DOUBLE AS category_code,
           ch.code::DOUBLE AS channel_code,
           coalesce(c.baseline_severity, 1)::DOUBLE AS category_baseline,
           coalesce(w.weight, 1.0)::DOUBLE AS channel_weight,
           l.kw_sub, l.kw_desc, l.kw_total,
           l.text_sev::DOUBLE AS text_sev, l.rt_sev::DOUBLE AS rt_sev
    FROM labelled l
    JOIN codes cc ON cc."column" = 'Issue_Category' AND cc.value = coalesce(l.Issue_Category, 'Unknown')
    JOIN codes ch ON ch."column" = 'Ticket_Channel' AND ch.value = coalesce(l.Ticket_Channel, 'Unknown')
    LEFT JOIN category_weights c ON c.category = l.Issue_Category
    LEFT JOIN channel_weights w ON w.channel = l.Ticket_Channel
)
"""

STRUCTURED_FEATURES_SQL = labelled_cte(_STRUCTURED + "SELECT * FROM structured")

_FEATURES = (
    "Resolution_Time_Hours", "Satisfaction_Score", "assigned_severity", "category_code", "channel_code",
    "category_baseline", "channel_weight", "kw_sub", "kw_desc", "kw_total", "text_sev", "rt_sev",
)


def _moment(i: int, c: str) -> str:
    v = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL ELSE {c} END"
    return (
        f"SELECT '{c}' AS feature, {i + 1} AS position, count({v})::BIGINT AS n, avg({v}) AS mean, "
        f"CASE WHEN stddev_pop({v}) IS NULL OR stddev_pop({v}) = 0 THEN 1.0 ELSE stddev_pop({v}) END AS scale "
        f"FROM structured"
    )


STANDARD_SCALE_SQL = labelled_cte(_STRUCTURED + "\nUNION ALL\n".join(_moment(i, c) for i, c in enumerate(_FEATURES)))
