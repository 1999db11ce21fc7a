"""DuckDB statements that state what the sampling jobs return."""

from __future__ import annotations

from triagelens.operators.labeling_sql import labelled_cte

CLASS_BALANCE_SQL = labelled_cte(
    """SELECT consistent_rows, mismatch_rows,
       consistent_rows / (mismatch_rows + 1e-9) AS pos_weight,
       greatest(consistent_rows, mismatch_rows) AS balanced_rows
FROM (SELECT count(*) FILTER (WHERE mismatch_label = 0) AS consistent_rows,
             count(*) FILTER (WHERE mismatch_label = 1) AS mismatch_rows
      FROM labelled)"""
)
