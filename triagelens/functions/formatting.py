"""Display text for severities, deltas, hours and confidences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagelens.functions.severity import usable_hours


def delta_text(delta: Column) -> Column:
    """'+2' for a positive delta, otherwise the plain number ('0', '-2')."""
    return F.when(delta > 0, F.concat(F.lit("+"), delta.cast("string"))).otherwise(delta.cast("string"))


def hours_text(hours: Column) -> Column:
    """Hours rounded half to even with ' hours', or 'unknown' when missing.

    ``bround`` runs first because ``format_string`` alone would round half up.
    """
    return F.when(usable_hours(hours), F.format_string("%.0f hours", F.bround(hours, 0))).otherwise(
        F.lit("unknown")
    )


def percent_text(probability: Column) -> Column:
    """100 * p rounded to one decimal and printed with a percent sign ('98.4%')."""
    return F.format_string("%.1f%%", F.bround(probability * F.lit(100.0), 1))
