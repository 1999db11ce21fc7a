"""Frozen configuration of a ticket-priority audit.

Every constant the labelling rule, the features and the model depend on lives
here, so a job can be re-run with other weights by passing another config
instead of editing code.  The phrase lists below are the defaults used when no
``severity_lexicon`` table is supplied; jobs that read the table use its rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Priority names and their ordinals, lowest first.
PRIORITY_SCALE: tuple[tuple[str, int], ...] = (
    ("Low", 0),
    ("Medium", 1),
    ("High", 2),
    ("Critical", 3),
)

# Urgency phrases, +2.0 each when present; order matters for the evidence lists.
URGENCY_PHRASES: tuple[str, ...] = (
    "crash", "crashes", "outage", "down", "breach", "fraud", "hack",
    "unauthorized", "data loss", "cannot access", "locked out", "security",
    "stolen", "account compromised", "api error", "500", "corrupted",
    "lost data", "not working", "payment failed", "overcharged", "phishing",
    "unrecognized", "suspicious activity", "alert notification", "login failed",
)

# Trivial phrases, -1.5 each when present.
TRIVIAL_PHRASES: tuple[str, ...] = (
    "hours of operation", "office location", "product question", "how to",
    "where is", "pricing", "demo request", "feature request",
    "subscription upgrade", "profile update", "update credit card",
)

# Escalation phrases: evidence only, no score; order matters.
ESCALATION_PHRASES: tuple[str, ...] = (
    "still not resolved", "escalate", "supervisor", "manager",
    "multiple times", "been waiting", "unacceptable", "legal action",
    "cancel", "cancellation", "chargeback", "dispute", "social media",
)

# Baseline severity (0..3) of each issue category.
CATEGORY_BASELINE: tuple[tuple[str, int], ...] = (
    ("Fraud", 3),
    ("Technical", 2),
    ("Billing", 2),
    ("Account", 1),
    ("General Inquiry", 0),
)

# Weight of each intake channel.
CHANNEL_WEIGHT: tuple[tuple[str, float], ...] = (
    ("Phone", 1.3),
    ("Chat", 1.1),
    ("Email", 1.0),
    ("Web Form", 0.9),
)

# Holdout quality gates: metric and the minimum it must reach.
QUALITY_GATES: tuple[tuple[str, float], ...] = (
    ("accuracy", 0.83),
    ("macro_f1", 0.82),
    ("recall_consistent", 0.78),
    ("recall_mismatch", 0.78),
)


@dataclass(frozen=True)
class Lexicon:
    """Ordered phrase lists with their score weights."""

    urgency: tuple[str, ...] = URGENCY_PHRASES
    trivial: tuple[str, ...] = TRIVIAL_PHRASES
    escalation: tuple[str, ...] = ESCALATION_PHRASES
    urgency_weight: float = 2.0
    trivial_weight: float = -1.5

    def scoring_terms(self) -> list[tuple[str, float]]:
        """(phrase, weight) pairs that contribute to the keyword score."""
        return [(p, self.urgency_weight) for p in self.urgency] + [
            (p, self.trivial_weight) for p in self.trivial
        ]


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings of one model preset."""

    trees: int = 600
    depth: int = 7
    learning_rate: float = 0.035
    row_sample: float = 0.85
    column_sample: float = 0.75
    min_child_weight: int = 2
    min_split_gain: float = 0.05
    seed: int = 42
    max_bins: int = 64
    # Rows the trees are grown from at most, half of them real; more are drawn from by a hash of their numbers.
    max_fit_rows: int = 40_000


# The production model and the smaller one the ablation study retrains per variant.
PRODUCTION_MODEL = BoostingParams()
ABLATION_MODEL = BoostingParams(trees=300, depth=6, learning_rate=0.05)


@dataclass(frozen=True)
class AuditConfig:
    """All tunables of the audit, with the defaults of the original rule."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    priority_scale: tuple[tuple[str, int], ...] = PRIORITY_SCALE
    default_priority_ordinal: int = 1
    category_baseline: tuple[tuple[str, int], ...] = CATEGORY_BASELINE
    default_category_baseline: int = 1
    channel_weight: tuple[tuple[str, float], ...] = CHANNEL_WEIGHT
    default_channel_weight: float = 1.0
    subject_weight: float = 0.7
    description_weight: float = 0.3
    text_signal_weight: float = 0.6
    # Keyword-score bands: score >= edge gives the severity, checked from the top.
    text_band_edges: tuple[tuple[float, int], ...] = ((3.0, 3), (1.4, 2), (0.0, 1))
    # Resolution-ratio bands: ratio <= edge gives the severity; faster is more severe.
    time_band_edges: tuple[tuple[float, int], ...] = ((0.4, 3), (0.8, 2), (1.5, 1))
    ratio_epsilon: float = 1e-6
    default_median_hours: float = 30.0
    max_urgency_evidence: int = 3
    max_escalation_evidence: int = 2
    subject_vocabulary: int = 300
    description_vocabulary: int = 400
    min_doc_count: int = 2
    holdout_fraction: float = 0.2
    split_seed: int = 42
    neighbours: int = 5
    quality_gates: tuple[tuple[str, float], ...] = QUALITY_GATES
    model: BoostingParams = PRODUCTION_MODEL
    # Largest small table that may be broadcast to every task.
    max_broadcast_rows: int = 100_000

    def priority_names(self) -> list[str]:
        return [name for name, _ in sorted(self.priority_scale, key=lambda p: p[1])]


DEFAULT_CONFIG = AuditConfig()
