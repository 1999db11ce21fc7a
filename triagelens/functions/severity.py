"""Column expressions of the severity rule.

Most are built-in Spark expressions over literals taken from the config.
Phrases are looked for in whole Arrow batches of texts, all in one pass over
the batch's bytes.  Each phrase counts by itself, also where phrases overlap
("crash" and "crashes" both count).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from triagelens.config import AuditConfig


def text_or_empty(c: Column | str) -> Column:
    """Lower-cased text with null read as the empty string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.coalesce(col, F.lit("")))


def phrase_places(texts: pa.Array, phrases: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each phrase the texts it occurs in, ascending, and the byte of the text where each occurrence begins.

    Places where two bytes begin some phrase are found first, so that each
    phrase is compared at few places only.  An empty phrase occurs at both ends
    of every text; a null text reads as empty.
    """
    texts, coded = texts.fill_null("").cast(pa.large_binary()), [phrase.encode() for phrase in phrases]
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    data = np.frombuffer(content or b"", np.uint8)[ends[0] : ends[-1]]
    data, ends = np.append(data, np.zeros(max(map(len, coded), default=0) + 1, np.uint8)), ends - ends[0]
    opens = np.zeros(1 << 16, bool)
    for phrase in coded:
        # A phrase of one byte may have any other one after it.
        opens[phrase[0] << 8 | np.arange(256) if len(phrase) == 1 else int.from_bytes(phrase[:2])] = bool(phrase)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    places = np.flatnonzero(opens[pairs])
    pairs, found = pairs[places], []
    for phrase in coded:
        if not phrase:
            both = np.stack([np.zeros(len(texts), int), np.diff(ends)], axis=1)
            found.append((np.repeat(np.arange(len(texts)), 2), both.ravel()))
            continue
        at = places[pairs == int.from_bytes(phrase[:2]) if len(phrase) > 1 else pairs >> 8 == phrase[0]]
        for nth in range(2, len(phrase)):
            at = at[data[at + nth] == phrase[nth]]
        # The last text that begins at or before a place holds it, unless the phrase runs on into the next one.
        row = np.searchsorted(ends, at, side="right") - 1
        inside = at + len(phrase) <= ends[np.minimum(row + 1, len(texts))]
        found.append((row[inside], at[inside] - ends[row[inside]]))
    return found


def rows_with_phrases(texts: pa.Array, phrases: Sequence[str]) -> list[np.ndarray]:
    """For each phrase the numbers of the texts it occurs in, ascending; a null text reads as empty."""
    return [np.unique(rows) for rows, _ in phrase_places(texts, phrases)]


def _summed(found: Iterable[np.ndarray], weights: Iterable[float], size: int) -> pa.Array:
    total = np.zeros(size)
    for rows, weight in zip(found, weights):
        total[rows] += weight
    return pa.array(total)


def _first_phrases(found: Sequence[np.ndarray], phrases: Sequence[str], keep: int, size: int) -> pa.ListArray:
    row = np.concatenate([np.zeros(0, int), *found])
    phrase = np.repeat(np.arange(len(phrases)), [len(rows) for rows in found])
    order = np.argsort(row, kind="stable")
    row, phrase = row[order], phrase[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < keep
    ends = np.searchsorted(row[first], np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(phrases, pa.string()).take(pa.array(phrase[first], pa.int64())))


def keyword_score(lowered: Column, terms: Iterable[tuple[str, float]]) -> Column:
    """Sum of the weights of the phrases that occur in ``lowered``; each counts once."""
    terms = [(phrase, float(weight)) for phrase, weight in terms]
    if not terms:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return _summed(rows_with_phrases(texts, [phrase for phrase, _ in terms]), [w for _, w in terms], len(texts))

    return score(lowered)


def text_signals(subject: Column, description: Column, cfg: AuditConfig) -> Column:
    """``struct<kw_sub, kw_desc, matched_urgency, matched_esc>`` of two lower-cased texts.

    Both are searched as one text, joined by a space, in a single pass.  A score
    counts the phrases that lie within its own text; the first matched phrases
    may also span both.
    """
    lex, terms = cfg.lexicon, cfg.lexicon.scoring_terms()
    phrases = list(dict.fromkeys([*(phrase for phrase, _ in terms), *lex.escalation]))
    kept = (("matched_urgency", lex.urgency, cfg.max_urgency_evidence), ("matched_esc", lex.escalation, cfg.max_escalation_evidence))

    @F.arrow_udf("struct<kw_sub: double, kw_desc: double, matched_urgency: array<string>, matched_esc: array<string>>")
    def signals(subject: pa.Array, description: pa.Array) -> pa.Array:
        size, length = len(subject), pc.binary_length(subject).to_numpy(zero_copy_only=False)
        texts = pc.binary_join_element_wise(subject, description, pa.scalar(" ", subject.type))
        anywhere, first, second = {}, {}, {}
        for phrase, (row, at) in zip(phrases, phrase_places(texts, phrases)):
            anywhere[phrase] = np.unique(row)
            first[phrase] = np.unique(row[at + len(phrase.encode()) <= length[row]])
            second[phrase] = np.unique(row[at > length[row]])
        weights = [float(weight) for _, weight in terms]
        columns = {
            name: _summed([own[phrase] for phrase, _ in terms], weights, size)
            for name, own in (("kw_sub", first), ("kw_desc", second))
        }
        for name, listed, keep in kept:
            columns[name] = _first_phrases([anywhere[phrase] for phrase in listed], listed, keep, size)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return signals(subject, description)


def weighted_text_score(kw_sub: Column, kw_desc: Column, cfg: AuditConfig) -> Column:
    """Subject and description scores fused in binary doubles, subject first."""
    return kw_sub * F.lit(float(cfg.subject_weight)) + kw_desc * F.lit(float(cfg.description_weight))


def text_severity(score: Column, cfg: AuditConfig) -> Column:
    """Band a keyword score into 0..3; the lowest band catches negative scores."""
    expr = F.lit(0)
    for edge, sev in reversed(cfg.text_band_edges):
        expr = F.when(score >= F.lit(float(edge)), F.lit(sev)).otherwise(expr)
    return expr.cast("int")


def usable_hours(hours: Column) -> Column:
    """True when the hours value is neither null nor NaN."""
    return hours.isNotNull() & ~F.isnan(hours)


def resolution_ratio(hours: Column, baseline: Column, cfg: AuditConfig) -> Column:
    """Hours relative to the category baseline; null when either side is missing."""
    return F.when(
        usable_hours(hours) & baseline.isNotNull(),
        F.try_divide(hours, baseline + F.lit(cfg.ratio_epsilon)),
    )


def resolution_severity(ratio: Column, cfg: AuditConfig) -> Column:
    """Band a resolution ratio into 0..3; faster than usual is more severe."""
    expr = F.lit(0)
    for edge, sev in reversed(cfg.time_band_edges):
        expr = F.when(ratio <= F.lit(float(edge)), F.lit(sev)).otherwise(expr)
    return expr.cast("int")


def fused_severity(text_sev: Column, rt_sev: Column, text_weight: float | Column) -> Column:
    """Weighted mean of the two signals, rounded half to even and clamped to 0..3."""
    w = text_weight if isinstance(text_weight, Column) else F.lit(float(text_weight))
    mixed = w * text_sev.cast("double") + (F.lit(1.0) - w) * rt_sev.cast("double")
    return F.greatest(F.lit(0), F.least(F.lit(3), F.bround(mixed, 0).cast("int")))


def literal_map(pairs: Sequence[tuple[object, object]]) -> Column:
    """A map literal from key-value pairs."""
    if not pairs:
        return F.create_map()
    args: list[Column] = []
    for k, v in pairs:
        args.extend([F.lit(k), F.lit(v)])
    return F.create_map(*args)


def lookup(c: Column, pairs: Sequence[tuple[object, object]], default: object) -> Column:
    """Exact, case-sensitive lookup in a literal map with a default for misses and nulls."""
    found = F.when(c.isNotNull(), F.try_element_at(literal_map(pairs), c))
    return F.coalesce(found, F.lit(default))


def priority_ordinal(priority: Column, cfg: AuditConfig) -> Column:
    return lookup(priority, list(cfg.priority_scale), cfg.default_priority_ordinal).cast("int")


def severity_name(ordinal: Column, cfg: AuditConfig) -> Column:
    """Ordinal back to its priority name."""
    return F.try_element_at(literal_map([(v, k) for k, v in cfg.priority_scale]), ordinal)


def mismatch_label(delta: Column, signals_agree: Column) -> Column:
    """1 for a gap of two or more, or a gap of one that both signals back."""
    gap = F.abs(delta)
    return ((gap >= 2) | ((gap == 1) & signals_agree)).cast("int")


def mismatch_type(delta: Column) -> Column:
    """Under-triage (positive delta) is a hidden crisis; anything else a false alarm."""
    return F.when(delta > 0, F.lit("Hidden Crisis")).otherwise(F.lit("False Alarm"))


def matched_phrases(lowered: Column, phrases: Sequence[str], keep: int) -> Column:
    """The first ``keep`` phrases found in ``lowered``, in lexicon order; never null."""
    if not phrases:
        return F.array().cast("array<string>")

    @F.arrow_udf("array<string>")
    def matched(texts: pa.Array) -> pa.Array:
        return _first_phrases(rows_with_phrases(texts, phrases), phrases, keep, len(texts))

    return matched(lowered)
