"""DuckDB statements that state what the submission stream keeps, and how agents fare through a day."""

from __future__ import annotations

from triagelens.operators.labeling_sql import labelled_sql

FIRST_RECEIVED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY Ticket_ID ORDER BY received_at, submission_id) AS rn
  FROM ticket_arrivals)
WHERE rn = 1
"""

AGENT_FATIGUE_CURVE_SQL = f"""
WITH first AS ({FIRST_RECEIVED_SQL}),
labelled AS ({labelled_sql("first", also=("received_at", "submission_id"))}),
ranked AS (
    SELECT mismatch_label, avg(mismatch_label) OVER (PARTITION BY Assigned_Agent) AS share,
           row_number() OVER (PARTITION BY Assigned_Agent, date_trunc('day', received_at)
                              ORDER BY received_at, submission_id) - 1 AS prior_tickets
    FROM labelled WHERE Assigned_Agent IS NOT NULL
)
SELECT prior_tickets, count(*) AS tickets, sum(mismatch_label)::BIGINT AS flagged,
       avg(mismatch_label) AS flagged_rate, sum(share) AS expected_flagged
FROM ranked GROUP BY prior_tickets
"""
