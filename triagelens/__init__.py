"""Audit support-ticket priorities with Spark.

Infer each ticket's severity from its wording and resolution time, flag the
tickets whose assigned priority disagrees, learn the flag with boosted trees,
explain each flag with evidence traced to input fields, and report where
under- and over-triage concentrate.
"""

__version__ = "0.2.0"
