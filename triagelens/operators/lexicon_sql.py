"""DuckDB statement that states which terms the lexicon lacks."""

from __future__ import annotations

from triagelens.operators.features_sql import word_terms

LEXICON_GAPS_SQL = f"""
WITH silent AS (
    SELECT p.ordinal IN (2, 3) AS urgent,
           list_distinct(list_concat({word_terms("Ticket_Subject")}, {word_terms("Ticket_Description")})) AS terms
    FROM ticket_history t JOIN priority_scale p ON p.priority = t.Priority_Level
    WHERE NOT EXISTS (
        SELECT 1 FROM severity_lexicon l
        WHERE l.kind IN ('urgency', 'trivial')
          AND (contains(lower(coalesce(t.Ticket_Subject, '')), l.phrase)
               OR contains(lower(coalesce(t.Ticket_Description, '')), l.phrase)))
), counts AS (
    SELECT term, count(*) AS tickets, count(*) FILTER (WHERE urgent) AS urgent_tickets
    FROM (SELECT urgent, unnest(terms) AS term FROM silent) GROUP BY term HAVING count(*) >= 2
), cells AS (
    SELECT *, urgent_tickets + 0.5::DOUBLE AS a, tickets - urgent_tickets + 0.5::DOUBLE AS b,
           (SELECT count(*) FROM silent WHERE urgent) - urgent_tickets + 0.5::DOUBLE AS c,
           (SELECT count(*) FROM silent WHERE NOT urgent) - (tickets - urgent_tickets) + 0.5::DOUBLE AS d
    FROM counts
)
SELECT term, tickets, urgent_tickets, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS strength FROM cells
"""
