"""DuckDB statements that state what conforming upload lines and the history of versions return."""

from __future__ import annotations

from triagelens.operators.labeling_sql import labelled_sql
from triagelens.sources.tables import TICKET_FIELDS


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _present(col: str) -> str:
    return f"CASE WHEN lower({_trim(col)}) IN ('', 'na', 'n/a', 'null', 'nan') THEN NULL ELSE {col} END"


_TEXT = ",\n       ".join(
    f"{_trim(_present(c)) if c == 'Ticket_ID' else _present(c)} AS {c}" for c in TICKET_FIELDS
)

UPLOAD_CONFORM_SQL = f"""
WITH t AS (
SELECT upload_id, uploaded_at, line_no,
       {_TEXT}
FROM ticket_uploads
), typed AS (
SELECT *,
  CASE WHEN regexp_full_match({_trim('Resolution_Time_Hours')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST({_trim('Resolution_Time_Hours')} AS DOUBLE) END AS hours,
  CASE WHEN regexp_full_match({_trim('Satisfaction_Score')}, '[+-]?[0-9]+(\\.0*)?')
       THEN TRY_CAST(regexp_extract({_trim('Satisfaction_Score')}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score,
  CASE WHEN regexp_full_match({_trim('Submission_Date')}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN TRY_STRPTIME({_trim('Submission_Date')}, '%Y-%m-%d')::DATE
       WHEN regexp_full_match({_trim('Submission_Date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN TRY_STRPTIME({_trim('Submission_Date')}, '%m/%d/%Y')::DATE END AS sdate
FROM t
)
SELECT upload_id, uploaded_at, line_no, Ticket_ID, Ticket_Subject, Ticket_Description, Issue_Category,
       Priority_Level, Ticket_Channel, hours AS Resolution_Time_Hours, score AS Satisfaction_Score,
       Customer_Email, Customer_Name, sdate AS Submission_Date, Assigned_Agent
FROM typed
WHERE Ticket_ID IS NOT NULL
  AND NOT (Resolution_Time_Hours IS NOT NULL AND hours IS NULL)
  AND NOT (Satisfaction_Score IS NOT NULL AND score IS NULL)
  AND NOT (Submission_Date IS NOT NULL AND sdate IS NULL)
"""

_CHANGES = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER versions THEN '{c}' END" for c in TICKET_FIELDS if c != "Ticket_ID"
)

TICKET_VERSION_HISTORY_SQL = f"""
WITH uploads AS ({UPLOAD_CONFORM_SQL}),
labelled AS ({labelled_sql("uploads", "uploads", by=("upload_id",), also=("upload_id", "line_no", "uploaded_at"))}),
one AS (
    SELECT * FROM labelled
    QUALIFY row_number() OVER (PARTITION BY Ticket_ID, upload_id ORDER BY line_no DESC) = 1
)
SELECT Ticket_ID, upload_id, line_no, row_number() OVER versions AS version_no, uploaded_at AS valid_from,
       lead(uploaded_at) OVER versions AS valid_to,
       CASE WHEN row_number() OVER versions = 1 THEN []
            ELSE list_filter([{_CHANGES}], lambda c: c IS NOT NULL) END AS changed_fields,
       severity_delta, mismatch_label,
       coalesce(mismatch_label <> lag(mismatch_label) OVER versions, false) AS verdict_changed
FROM one
WINDOW versions AS (PARTITION BY Ticket_ID ORDER BY uploaded_at, upload_id)
"""
