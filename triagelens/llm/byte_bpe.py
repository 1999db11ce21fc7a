"""Byte-level BPE token ids and counts, looked up word by word.

A byte-level BPE tokenizer never merges across a space that stands between two
other characters, so a text's ids are those of its space-separated units in a
row.  Units recur, so each worker keeps the ids of those it has met and asks
the tokenizer only for new ones, apart from the punctuation that ends them.
All new units of a batch are encoded in one go, as one text, and told apart by
the tokens that begin with a space.  Texts where white space meets white space
around a space go to the tokenizer whole.
"""

from __future__ import annotations

import itertools
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triagelens.llm.batches import kept_by_worker

# Units a worker remembers at most; further ones are encoded anew in each batch.
REMEMBERED_UNITS = 500_000
LONGEST_REMEMBERED = 48
# How byte-level vocabularies write a space.
SPACE = "\u0120"

# Punctuation that no word goes on with and no contraction or special token can begin in.
_ENDINGS = "".join(set(string.punctuation) - set("_'<"))
_SPACE_AMONG_SPACES = re.compile(r"\s (?:\s|\Z)")


class UnitEncoder(dict):
    """Maps a space-separated unit to the 32-bit ids of " " + unit."""

    def __init__(self, path: str, remembered: int = REMEMBERED_UNITS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.most = remembered
        self.tokenizer = Tokenizer.from_file(path)
        self.by_units = not any(
            re.search(r"\s", t.content) or t.lstrip or t.rstrip
            for t in self.tokenizer.get_added_tokens_decoder().values()
        )
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of(self, units: list[str]) -> dict[str, bytes]:
        """The ids of units that neither are empty nor begin with white space."""
        if not units:
            return {}
        joined = self.tokenizer.encode_batch_fast([" " + " ".join(units)], add_special_tokens=False)[0].ids
        ids = np.array(joined, "<u4")
        starts = np.flatnonzero(self.opens[ids]) * 4
        if len(starts) != len(units):
            return {unit: self.whole(" " + unit) for unit in units}
        raw, ends = ids.tobytes(), [*starts[1:].tolist(), len(ids) * 4]
        return {unit: raw[a:b] for unit, a, b in zip(units, starts.tolist(), ends)}

    def _new(self, units: list[str]) -> list[bytes]:
        """The ids of units not remembered; their words are, while there is room."""
        words = [word if word.isalpha() else unit for word, unit in zip([unit.rstrip(_ENDINGS) for unit in units], units)]
        endings = [unit[len(word) :] for word, unit in zip(words, units)]
        ids_of_ending = {ending: self.whole(ending) for ending in set(endings)}
        # Looked up one by one: a set's difference would go through all that is remembered.
        new = {word for word in words if word not in self}
        spaced = {word for word in new if not word or word[0].isspace()}
        found = self._ids_of(list(new - spaced)) | {word: self.whole(" " + word) for word in spaced}
        ids = [(found.get(word) or self[word]) + ids_of_ending[ending] for word, ending in zip(words, endings)]
        short = (word for word in found if len(word) <= LONGEST_REMEMBERED)
        self.update((word, found[word]) for word in itertools.islice(short, max(0, self.most - len(self))))
        return ids

    def encode_all(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's closed by ``end_id``, and where each text begins and ends."""
        values = [text or "" for text in texts.to_pylist()]
        by_units = [self.by_units and not _SPACE_AMONG_SPACES.search(text) for text in values]
        # No space stands before a text's first unit; a text that is not split is all first unit.
        first = [self.whole(text.split(" ", 1)[0] if split else text) for text, split in zip(values, by_units)]
        split = pc.split_pattern(pa.array([v if s else "" for v, s in zip(values, by_units)], pa.large_string()), " ")
        coded = split.values.dictionary_encode()
        units = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.get, units))
        new = [at for at, known in enumerate(ids) if known is None]
        for at, found in zip(new, self._new([units[at] for at in new])):
            ids[at] = found

        entries = [*ids, *first, np.array([end_id], "<u4").tobytes()]
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        begins = np.cumsum(sizes) - sizes
        starts = split.offsets.to_numpy().astype(np.int64)
        order = coded.indices.to_numpy().astype(np.int64)
        order[starts[:-1]] = len(ids) + np.arange(len(first))
        order = np.insert(order, starts[1:], len(entries) - 1)
        ends = np.cumsum(sizes[order])
        place = np.repeat(begins[order] - ends + sizes[order], sizes[order]) + np.arange(ends[-1] if len(ends) else 0)
        last = starts[1:] + np.arange(len(first))
        return np.frombuffer(b"".join(entries), "<u4")[place], np.append(0, ends[last])


def unit_encoder(path: str, remembered: int = REMEMBERED_UNITS) -> UnitEncoder:
    """One encoder per worker process and tokenizer file."""
    return kept_by_worker(("units", path, remembered), lambda: UnitEncoder(path, remembered))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
