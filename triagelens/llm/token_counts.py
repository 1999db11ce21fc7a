"""Exact BPE token counts at every prefix of a text.

The last token of a BPE encoding fixes the rest: if a prefix ends in token t,
the encoding before t is that of the shorter prefix.  So one left-to-right pass
finds, for each prefix, its last token and with it count[i] = count[i - |t|] + 1.
A token may follow another only if BPE keeps the two apart.  With the counts at
hand, truncation to a budget and counts of any leading part need no encoding.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns, kept_by_worker

# How a byte-level BPE vocabulary splits text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces, and space-separated units of pieces, that a worker remembers at most of each.
REMEMBERED_PIECES = 400_000
LONGEST_REMEMBERED = 48


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PrefixCounter(dict):
    """Maps a piece to the steps of its token count, one signed byte per character."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (i, a, b) for i, (a, b) in reversed(list(enumerate(merges)))}
        self.longest = max(map(len, self.parts), default=1)
        self.alphabet = byte_alphabet()
        self.split = regex.compile(PIECES).findall
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("(" + "|".join(special) + ")") if special else None
        self.runs = re.compile(r"\s\s+(?=\S)").finditer
        self.spaces_meet = re.compile(r"\s (?:\s|\Z)").search
        self.units: dict[str, bytes] = {}
        self.known: dict[tuple[str, str], bool] = {}

    def apart(self, left: str, right: str) -> bool:
        """Whether BPE leaves ``left`` and ``right`` unmerged when they stand side by side.

        Undoes both tokens' merges, latest first, and looks whether a merge over
        the border would have come before the one being undone.
        """
        limit = len(self.rank)
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            # At equal rank the left pair merges first, so it is undone last.
            if b is None or (a is not None and a[0] > b[0]):
                limit, left = a[0], a[2]
            else:
                limit, right = b[0] + 1, b[1]

    def counts(self, piece: str) -> list[int]:
        """The number of tokens of each prefix of one piece, by characters, the empty one first."""
        coded = "".join([self.alphabet[b] for b in piece.encode()])
        parts, known, longest = self.parts, self.known, self.longest
        count, last = [0], [""]
        for end in range(1, len(coded) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = coded[start:end]
                if token in parts or start == end - 1:
                    pair = last[start], token
                    fits = known.get(pair) if start else True
                    if fits is None:
                        fits = self.apart(*pair)
                        if len(known) < REMEMBERED_PIECES:
                            known[pair] = fits
                    if fits:
                        count.append(count[start] + 1)
                        last.append(token)
                        break
        if len(coded) == len(piece):
            return count
        ends = np.cumsum([0] + [len(char.encode()) for char in piece])
        return [count[end] for end in ends]

    def __missing__(self, piece: str) -> bytes:
        if piece[0] == "'" and len(piece) > 1 and piece[1].isalpha():
            # A contraction is one piece only when complete.
            totals = [sum(self.counts(p)[-1] for p in self.split(piece[:i])) for i in range(len(piece) + 1)]
        else:
            totals = self.counts(piece)
        steps = bytes([(b - a) & 255 for a, b in pairwise(totals)])
        if len(self) < REMEMBERED_PIECES and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = steps
        return steps

    def _unit(self, unit: str) -> bytes:
        steps = b"".join([self[piece] for piece in self.split(" " + unit)])
        if len(self.units) < REMEMBERED_PIECES and len(unit) <= LONGEST_REMEMBERED:
            self.units[unit] = steps
        return steps

    def _plain(self, text: str) -> bytes:
        if self.spaces_meet(text):
            steps = b"".join([self[piece] for piece in self.split(text)])
        else:
            # A piece never reaches over a space between two other characters.
            first, *rest = text.split(" ")
            found = self.units.get
            steps = b"".join(
                [self[piece] for piece in self.split(first)]
                + [found(unit) or self._unit(unit) for unit in rest]
            )
        runs = list(self.runs(text))
        if runs:
            fixed = np.frombuffer(steps, np.int8).copy()
            for run in runs:
                # While a text ends inside white space, that white space is one piece.
                at, total = run.end() - 1, self.counts(run[0])
                step = total[-1] - total[-2]
                fixed[at + 1] += fixed[at] - step
                fixed[at] = step
            steps = fixed.tobytes()
        return steps

    def steps(self, text: str | None) -> bytes:
        """How the token count changes with each character of ``text``."""
        if not text:
            return b""
        if self.special is None:
            return self._plain(text)
        out = []
        parts = self.special.split(text)
        for before, token in zip(parts[::2], [*parts[1::2], ""]):
            if not token:
                out.append(self._plain(before) if before else b"")
                continue
            # Spelled out like other text until its last character completes the token.
            spelled = np.frombuffer(self._plain(before + token), np.int8).copy()
            total = int(np.frombuffer(self._plain(before), np.int8).sum(dtype=np.int64)) if before else 0
            spelled[-1] = total + 1 - int(spelled[:-1].sum(dtype=np.int64))
            out.append(spelled.tobytes())
        return b"".join(out)


def prefix_counter(path: str) -> PrefixCounter:
    return kept_by_worker(("prefixes", path), lambda: PrefixCounter(path))


def tokens_at(steps: bytes) -> np.ndarray:
    """The exact token count of every prefix, the empty one first."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_within(steps: bytes, budget: int) -> int:
    """How many leading characters fit a budget of tokens."""
    return int(np.flatnonzero(tokens_at(steps) <= budget)[-1])


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", prefixes: bool = True) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and, if asked for, ``token_steps``.

    ``token_steps`` holds one signed byte per character: :func:`tokens_at` turns
    it into the count at every prefix, :func:`longest_within` into a cut for a
    budget.  Null and empty texts count 0 and have no steps.
    """
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    if prefixes:
        fields.append(T.StructField("token_steps", T.BinaryType()))

    def compute(batch):
        counter = prefix_counter(tokenizer)
        n_bytes, n_tokens, kept = [], [], []
        for value in batch.column(text):
            value = value.as_py() or ""
            steps = counter.steps(value)
            n_bytes.append(len(value.encode()))
            n_tokens.append(int(np.frombuffer(steps, np.int8).sum(dtype=np.int64)))
            if prefixes:
                kept.append(steps)
        return [n_bytes, n_tokens] + [kept] * prefixes

    return add_columns(docs, fields, compute, keep=[c for c in docs.columns if c != text] if not prefixes else None)
