"""The main text of HTML pages by a conditional random field over their blocks.

A page is read as a row of leaf blocks, each with its ancestors' tags and class
words and with features of its text.  A linear-chain conditional random field,
trained on labelled pages, decides which blocks belong to the article; the
Viterbi path is the likeliest row of decisions.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns

UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_WORDS = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Scope:
    """An open element: its tag, the names that no element around it has, and that element.

    Blocks and elements inside share it, so unclosed tags cost no more than others.
    """

    tag: str
    names: tuple[str, ...]
    around: Scope | None


@dataclass
class Block:
    scope: Scope | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockReader(HTMLParser):
    """Collects a page's leaf blocks; unclosed and stray tags do no harm."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Scope | None]] = []
        self.count: Counter[str] = Counter()
        self.names: set[str] = set()
        self.scope: Scope | None = None
        self.hidden = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.current = None
            if tag == "body" or self.count["head"] and tag not in UNSEEN:
                self._close("head")
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and self.open and tag in (
                t for t, _ in self.open[-3:]
            ):
                self._close(tag)
            words = [w for name, value in attrs if name in ("class", "id", "role") for w in _WORDS.findall((value or "").lower())]
            new = tuple(name for name in dict.fromkeys([tag, *["." + w for w in words]]) if name not in self.names)
            self.names.update(new)
            self.scope = Scope(tag, new, self.scope)
        self.open.append((tag, None if tag in INLINE else self.scope))
        self.count[tag] += 1
        self.hidden += tag in UNSEEN

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def _close(self, tag):
        """Close the innermost open ``tag`` and all that is open inside it."""
        closed = None if self.count[tag] else tag
        while closed != tag:
            closed, scope = self.open.pop()
            self.count[closed] -= 1
            self.hidden -= closed in UNSEEN
            if scope:
                self.names.difference_update(scope.names)
                self.scope = scope.around

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.current = None
        self._close(tag)

    def handle_data(self, data):
        if self.hidden:
            return
        if self.current is None:
            if data.isspace():
                return
            self.current = Block(self.scope)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if any(tag == "a" for tag, _ in self.open[-4:]):
            self.current.linked += len(data)


def blocks_of(html: str | None) -> list[Block]:
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    return [b for b in reader.blocks if b.text]


def scopes_of(block: Block) -> Iterator[Scope]:
    """The elements around a block, innermost first."""
    scope = block.scope
    while scope:
        yield scope
        scope = scope.around


def own_features(block: Block) -> list[str]:
    """Names of the features of a block's text and of the element it stands in."""
    text = block.text
    length = min(5, len(text.split()).bit_length())
    links = int(3 * min(1.0, block.linked / len(text)))
    own = ["own " + block.scope.tag] if block.scope else []
    return [*own, f"words {length}", f"links {links}", "ends" if text[-1] in ".!?:;\"'”»" else "open"]


class BlockField:
    """A two-state chain: feature weights for the article, and weights of transitions."""

    def __init__(self, weights: dict[str, float], start: np.ndarray, steps: np.ndarray):
        self.weights = weights
        self.start = start
        self.steps = steps

    def score(self, block: Block, known: dict[Scope, float]) -> float:
        """The block's weights; ``known`` keeps those of the elements around the page's blocks."""
        new = list(itertools.takewhile(lambda scope: scope not in known, scopes_of(block)))
        for scope in reversed(new):
            own = sum(self.weights.get("in " + name, 0.0) for name in scope.names)
            known[scope] = own + (known[scope.around] if scope.around else 0.0)
        around = known[block.scope] if block.scope else 0.0
        return around + sum(self.weights.get(name, 0.0) for name in own_features(block))

    def decide(self, blocks: list[Block]) -> list[bool]:
        """The Viterbi path: whether each block belongs to the article."""
        best, back, known = None, [], {}
        (s00, s01), (s10, s11) = self.steps.tolist()
        for block in blocks:
            own = self.score(block, known)
            if best is None:
                best = self.start[0], self.start[1] + own
                continue
            from_out, from_in = best
            back.append((from_in + s10 > from_out + s00, from_in + s11 > from_out + s01))
            best = max(from_out + s00, from_in + s10), max(from_out + s01, from_in + s11) + own
        if best is None:
            return []
        states = [bool(best[1] > best[0])]
        for came_from in reversed(back):
            states.append(bool(came_from[states[-1]]))
        return states[::-1]


def fit(pages: list[tuple[list[Block], list[bool]]], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> BlockField:
    """Maximise the conditional likelihood of labelled pages by forward-backward gradients."""
    pages = [(blocks, flags) for blocks, flags in pages if blocks]
    names: dict[str, int] = {}
    longest = max(len(blocks) for blocks, _ in pages)
    rows, columns = [], []
    truth = np.zeros((len(pages), longest), int)
    there = np.zeros((len(pages), longest), bool)
    for i, (blocks, flags) in enumerate(pages):
        there[i, : len(blocks)], truth[i, : len(blocks)] = True, flags
        for t, block in enumerate(blocks):
            around = ["in " + name for scope in scopes_of(block) for name in scope.names]
            for name in around + own_features(block):
                rows.append(i * longest + t)
                columns.append(names.setdefault(name, len(names)))
    rows, columns = np.array(rows), np.array(columns)
    pairs = there[:, 1:]
    seen_steps = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[pairs], minlength=4).reshape(2, 2)
    seen_start = np.bincount(truth[:, 0], minlength=2)

    theta = np.zeros(len(names) + 6)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        start, steps = theta[-6:-4], theta[-4:].reshape(2, 2)
        own = np.zeros((len(pages), longest, 2))
        own[:, :, 1] = np.bincount(rows, theta[columns], there.size).reshape(there.shape)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        forward[:, 0] = start + own[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + own[:, t]
            forward[:, t] = np.where(there[:, t, None], moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[:, :, None]
        both = np.exp(
            forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None, :] - total[:, None, None, None]
        )
        gradient = np.concatenate(
            [
                np.bincount(columns, (truth - chance[:, :, 1]).ravel()[rows], len(names)),
                seen_start - chance[:, 0].sum(0),
                (seen_steps - (both * pairs[:, :, None, None]).sum((0, 1))).ravel(),
            ]
        ) / len(pages) - decay * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return BlockField({n: float(theta[i]) for n, i in names.items()}, theta[-6:-4].copy(), theta[-4:].reshape(2, 2).copy())


def with_main_text(pages: DataFrame, model: BlockField, html: str = "html") -> DataFrame:
    """``pages`` with ``text``: the article's blocks in page order, one a line.

    Null, empty and textless pages get an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(batch):
        own = shared.value
        texts = []
        for value in batch.column(html):
            blocks = blocks_of(value.as_py())
            texts.append("\n".join([b.text for b, inside in zip(blocks, own.decide(blocks)) if inside]))
        return [texts]

    return add_columns(pages, [T.StructField("text", T.StringType())], compute, keep=[c for c in pages.columns if c != html])
