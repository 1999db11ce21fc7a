"""Labelled pages to train the main-text model on.

Page layouts with known roles are filled with sentences taken from the corpus
at hand, so every block's label is known and its words are the corpus's own.
"""

from __future__ import annotations

import random
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns
from triagelens.llm.page_text import Block, blocks_of

# Marks that stand in a block's text until its label is read off.
_ARTICLE, _OTHER = "\ue000", "\ue001"

ARTICLE_FRAMES = [
    "{}",
    "<div>{}</div>",
    "<article>{}</article>",
    "<main><article class='post'>{}</article></main>",
    "<main>{}</main>",
    "<div id='content'>{}</div>",
    "<div class='post-content entry'>{}</div>",
    "<section class='story article-body'>{}</section>",
    "<div role='main' class='text'>{}</div>",
]
MENUS = ["<nav><ul>{}</ul></nav>", "<div class='menu navbar'><ul>{}</ul></div>", "<ul id='breadcrumb'>{}</ul>"]
BEFORE = [
    "<header class='site-header'><p>{}</p></header>",
    "<div class='ad'>{}</div>",
    "<div class='banner advert'><p>{}</p></div>",
    "<div class='cookie notice' role='alert'><p>{}</p></div>",
    "<form class='search'><label>{}</label><button>{}</button></form>",
]
INSIDE = [
    "<aside><p>{}</p></aside>",
    "<div class='ad sponsored'><p>{}</p></div>",
    "<div class='share social'>{}</div>",
    "<form class='newsletter subscribe'><p>{}</p><button>{}</button></form>",
    "<div class='related'><p>{}</p></div>",
]
AFTER = [
    "<aside class='sidebar'><h3>{}</h3><p>{}</p></aside>",
    "<section id='comments'><h3>{}</h3><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>",
    "<div class='sidebar widget'><p>{}</p></div>",
    "<div class='comments'><ul><li>{}</li><li>{}</li></ul></div>",
    "<div class='popup modal notice'><p>{}</p></div>",
]
FOOTERS = ["<footer>{}</footer>", "<footer class='site-footer'><p>{}</p></footer>", "<div id='footer'>{}</div>"]
PARAGRAPHS = ["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<p><b>{}</b><br>", "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>"]


def compose(sentences: list[str], count: int, seed: int = 7) -> list[tuple[list[Block], list[bool]]]:
    """``count`` pages' blocks and labels, built from ``sentences``."""
    draw = random.Random(seed)

    def fill(frame: str, mark: str, longest: int) -> str:
        def words():
            text = " ".join(draw.choice(sentences) for _ in range(draw.randint(1, longest)))
            return mark + escape(text if longest > 1 else text[: draw.randint(3, 80)])

        return frame.format(*[words() for _ in range(frame.count("{}"))])

    def some(frames: list[str], most: int, longest: int = 2) -> str:
        return "".join(fill(f, _OTHER, longest) for f in draw.sample(frames, draw.randint(0, most)))

    pages = []
    for _ in range(count):
        links = "".join(fill("<li><a href='/x'>{}</a></li>", _OTHER, 1) for _ in range(draw.randint(2, 7)))
        body = [fill(draw.choice(PARAGRAPHS), _ARTICLE, 6) for _ in range(draw.randint(1, 10))]
        if draw.random() < 0.4:
            body.insert(draw.randint(0, len(body)), some(INSIDE, 2))
        title = fill(draw.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>"]), _ARTICLE, 1)
        html = (
            draw.choice(MENUS).replace("{}", links)
            + some(BEFORE, 3)
            + draw.choice(ARTICLE_FRAMES).replace("{}", title + "".join(body))
            + some(AFTER, 3)
            + fill(draw.choice(FOOTERS), _OTHER, 2)
        )
        blocks = blocks_of(f"<html><body>{html}</body></html>")
        flags = [_ARTICLE in b.text for b in blocks]
        for block in blocks:
            block.parts = [part.replace(_ARTICLE, "").replace(_OTHER, "") for part in block.parts]
        pages.append(([b for b in blocks if b.text], [f for b, f in zip(blocks, flags) if b.text]))
    return pages


def sentences_from(pages: DataFrame, max_pages: int = 200, max_sentences: int = 20_000, html: str = "html") -> list[str]:
    """At most ``max_sentences`` sentences of at most ``max_pages`` whole, different pages.

    Both are chosen by a hash of their text, and tasks cut the pages up, so no page reaches the driver.
    """
    digest = F.xxhash64(html)
    pages = pages.where(F.col(html).isNotNull()).select(html)
    chosen = [r["page"] for r in pages.select(digest.alias("page")).distinct().orderBy("page").limit(max_pages).collect()]

    def compute(batch):
        texts = [[b.text for b in blocks_of(value.as_py())] for value in batch.column(html)]
        return [[[s.strip() + "." for text in of_page for s in text.split(".") if s.strip()] for of_page in texts]]

    field = T.StructField("sentences", T.ArrayType(T.StringType()))
    cut = add_columns(pages.where(digest.isin(chosen)).distinct(), [field], compute, keep=[])
    found = cut.select(F.explode("sentences").alias("sentence")).orderBy(F.xxhash64("sentence"), "sentence")
    return [r["sentence"] for r in found.limit(max_sentences).collect()] or ["Text."]
