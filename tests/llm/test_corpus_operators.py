"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow
import pytest

from corpus_pipeline import in_a_language, without_near_duplicates
from triagelens.llm import decontamination, host_quality, language, toxicity, url_reputation
from triagelens.llm.byte_bpe import UnitEncoder, tokenizer_path, unit_encoder
from triagelens.llm.labelled_pages import compose
from triagelens.llm.near_duplicates import near_duplicates
from triagelens.llm.packing import document_pieces, pack, plan_packing
from triagelens.llm.page_text import blocks_of, fit, with_main_text
from triagelens.llm.queries import page_outcomes
from triagelens.llm.token_counts import longest_within, prefix_counter, tokens_at, with_token_counts
from triagelens.llm.token_files import read_token_files, with_crc32, write_token_files
from triagelens.llm.url_reputation import UrlRule, judge_urls

DOCS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def bpe() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(["river", "stone", "walks", "Blue", "seven", "late,", "mills"]) + str(draw.randint(0, 400)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    odd = [None, "", " \n\t", "one", "two words", "  lead  and   trail  ", "a" * 3000, "é ß 日本 🎉 don't <|endoftext|> x"]
    return odd + [sentence(draw, n) for n in (3, 12, 60, 700, 5000)] + ["same text here again"] * 2


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "few", "few", "FEW"]
    for copies in (1, 2, 40):
        base = sentence(draw, 80).split()
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.randint(0, 6)):
                words[draw.randrange(len(words))] = f"new{draw.randint(0, 10**6)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_duplicates(frame(spark, texts), shingle=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, one), (2, two), (2, one + " more"), (2, three), (2, three), (5, two), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(map(tuple, without_near_duplicates(spark, docs, "").collect()))
    assert kept == Counter([(1, one), (2, two), (2, three), (None, one), (None, one)])


def test_passages_equal_brute_force(spark, texts):
    draw = random.Random(9)
    source = sentence(draw, 40)
    docs = [*texts, f"x {source} y", source[: len(source) // 2] + " end", "only a SHORT-item here"]
    items = [("7", source), ("12", "short item"), ("3", None), (None, "!!"), ("7", source)]
    found = decontamination.find_passages(
        frame(spark, docs), spark.createDataFrame(items, "item_id string, text string"), block_bytes=64
    ).collect()
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for row in found:
        words, hit, ids = split((docs[row["doc_id"]] or "").lower()), set(), set()
        for item, text in items:
            own = split((text or "").lower())
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(item)
        covered = {i for s in row["hits"] for i in range(s["start"], s["end"])}
        assert (row["n_words"], covered, row["item_ids"]) == (len(words), hit, sorted(ids))


def test_toxic_sentences_are_learnt_and_located(spark):
    draw = random.Random(1)
    clean = [". ".join(sentence(draw, 8) for _ in range(6)) for _ in range(400)]
    docs = [t + f". You {draw.choice(['zorbly', 'grunkish'])} one. " + sentence(draw, 5) if i % 4 == 0 else t for i, t in enumerate(clean)]
    model = toxicity.fit(docs[:300], [int(i % 4 == 0) for i in range(300)])
    rows = toxicity.with_toxicity(frame(spark, [*docs[300:], None, ""]), model).orderBy("doc_id").collect()
    right = [(r["toxicity"] >= 0.3) == (i % 4 == 0) for i, r in enumerate(rows[:100])]
    assert sum(right) >= 97
    assert all("You" in r["toxic_sentences"][0] for i, r in enumerate(rows[:100]) if i % 4 == 0 and r["toxic_sentences"])
    assert [r["toxicity"] for r in rows[100:]] == [0.0, 0.0]
    clean = [text for i, text in enumerate(docs[300:]) if i % 4]
    long_text, = toxicity.with_toxicity(frame(spark, [" ".join(clean * 200)]), model).collect()
    assert long_text["toxicity"] < 0.3


def test_counts_at_every_prefix(spark, texts, bpe):
    counter, encode = prefix_counter(bpe), unit_encoder(bpe).tokenizer.encode
    for text in [t[:150] for t in texts if t] + ["it's  \n\n 'll", "x <|endoftext|>\n y"]:
        steps = counter.steps(text)
        want = [len(encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert tokens_at(steps).tolist() == want
        assert longest_within(steps, 3) == max(i for i, n in enumerate(want) if n <= 3)
    for row in with_token_counts(frame(spark, texts), bpe).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(encode(text, add_special_tokens=False).ids))


def test_main_text_of_pages(spark):
    pages = compose(["One plain sentence.", "Another of them, longer than before.", "Third"], 300)
    model = fit(pages[:200])
    flags = [(a, b) for blocks, want in pages[200:] for a, b in zip(model.decide(blocks), want)]
    assert np.mean([a == b for a, b in flags]) > 0.97
    page = (
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some\n  text, <b>bold</b>.<script>no()</script>"
        "<p>More text.</article><footer>Imprint</footer>"
    )
    got = with_main_text(spark.createDataFrame([(page,), (None,), ("",)], "html string"), model).collect()
    assert [r["text"] for r in got] == ["A & B\nSome text, bold.\nMore text.", "", ""]
    assert blocks_of("<") is not None


def test_unclosed_tags_cost_no_more_than_others():
    started = time.process_time()
    blocks = blocks_of("<html><head><body>" + "<div class='a'>text" * 50_000 + "</p></div>last")
    assert len(blocks) == 50_001 and blocks[-1].text == "last"
    assert time.process_time() - started < 10


def test_packing_leaves_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(i, i % 9 + 1, "mine", -1, "b") for i in range(50)], "doc_id long, length long, part string, NTH int, before string")
    rows = pack(pieces, 10).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(map(tuple, pieces.collect()))


def test_packing_keeps_every_token_once(spark, texts, bpe):
    encode = unit_encoder(bpe).tokenizer.encode
    rows = pack(document_pieces(frame(spark, texts), bpe, 2, 128), 128).collect()
    by_doc: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = [x for r in pieces for x in r["ids"]]
        assert ids == encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
        assert all(r["length"] == 128 for r in pieces[1:])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_packing_plan_is_close_to_the_bound():
    draw = random.Random(2)
    histogram = Counter(draw.randint(1, 1023) for _ in range(50_000))
    runs = plan_packing(dict(histogram), 1024)
    placed = Counter()
    for run in runs:
        for length, _ in run.places:
            placed[length] += run.count
    assert placed == histogram
    assert sum(run.count for run in runs) <= 1.02 * sum(n * c for n, c in histogram.items()) / 1024


def test_token_files_round_trip(spark, texts, bpe, tmp_path):
    write_token_files(frame(spark, texts), str(tmp_path / "ids"), bpe, 0)
    rows = with_crc32(read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = unit_encoder(bpe).tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_language_of_unseen_texts(spark):
    draw = random.Random(4)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["keit", "und", "sch"], "cc": ["eau", "les", "oux"]}
    rows = [(i, " ".join("".join(draw.choices(parts[g], k=3)) for _ in range(30)), g) for i in range(300) for g in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    got = language.with_language(docs.where("doc_id >= 200"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98
    assert [model.predict(t) for t in (None, "", "12 ² !")] == [("und", 0.0)] * 3
    assert language.train(docs.limit(0)).predict("text") == ("und", 0.0)


def test_rare_language_is_learnt_beside_a_common_one(spark):
    draw = random.Random(6)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["keit", "und", "sch"]}
    langs = ["aa"] * 3000 + ["bb"] * 20
    rows = [(i, " ".join("".join(draw.choices(parts[g], k=3)) for _ in range(30)), g) for i, g in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, max_documents=20, max_entries=40)
    assert model.languages == ["aa", "bb"] and 40 <= len(model.place) <= 80
    assert [model.predict(t)[0] for t in ("thetioning ingthe", "undkeitsch schund")] == ["aa", "bb"]


def test_texts_stay_if_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in in_a_language(spark, docs, "").collect()) == [1, 4]


def test_quality_measures_equal_brute_force(spark, texts):
    docs = [*texts, "a b c a b c x\na b c\n\n \na b c", "# $ x | y"]
    rows = host_quality.judge_documents(frame(spark, docs).selectExpr("*", "if(doc_id % 2 = 0, null, 'h') AS source")).collect()
    for row in rows:
        text = docs[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 900 else set()
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        )
        if len(words) < 900:
            assert row["n_repeat_words"] == len(again)
    assert len(rows) == len(docs)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.net/en/1", "x://net/a", "x://bad.com?q/", None, "none", "x://good.com/de/", "x://sub.good.com#/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.com", True)] * 60 + [("good.com", False)] * 60, "host string, bad boolean")
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, outcomes, rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("net", "/a", "net/", "block"),
        2: ("bad.com", "", None, "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("good.com", "/de/", None, "allow"),
        6: ("sub.good.com", "", None, "allow"),
    }


def test_hosts_without_labelled_pages_are_judged_by_their_domain_or_suffix(spark):
    bad = [(f"{h}.bad.com", True) for h in "ab"] * 40 + [("x.worse", True), ("y.worse", True)] * 40 + [("10.0.7.9", True)] * 60
    fine = [(f"site{i}.com", i % 4 == 0) for i in range(40)] * 20
    outcomes = spark.createDataFrame(bad + fine, "host string, bad boolean")
    urls = {
        "new.bad.com": "block", "a.bad.com": "block", "new.bad.com:8080": "block", "new.worse": "block", "site1.com": "allow",
        "new.site1.com": "allow", "new.com": "allow", "new.org": "allow", "10.0.7.9": "block", "10.1.7.9": "allow",
    }
    pages = spark.createDataFrame([(f"http://{h}/",) for h in urls], "url string")
    assert {r["host"]: r["verdict"] for r in judge_urls(pages, outcomes, []).collect()} == urls
    # A host with a clean record of its own stays, whatever its domain's.
    mixed = spark.createDataFrame(bad * 20 + fine + [("fine.bad.com", False)] * 200, "host string, bad boolean")
    pages = spark.createDataFrame([("http://fine.bad.com/",), ("http://new.bad.com/",)], "url string")
    assert [r["verdict"] for r in judge_urls(pages, mixed, []).orderBy("host").collect()] == ["allow", "block"]


def test_outcomes_reach_pages_of_any_layout(spark):
    lines = ["Le café de la gare est fermé depuis hier.", "Une élève y a laissé son vélo près du mur."]
    plain = "".join(f"<p>{line}</p>" for line in lines)
    coded = plain.replace("é", "&eacute;").replace("è", "&#232;")
    pages = [
        ("http://a.com/", f"<body><article>{coded}</article></body>"),
        ("http://b.com/", f"<body><nav><ul><li><a href='/'>Accueil</a></li></ul></nav><main>{plain}</main><footer>Contact</footer></body>"),
        ("http://c.com/", ""),
        ("http://d.com/", f"<body><article><h1>Un titre</h1>{plain}</article></body>"),
    ]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    found = page_outcomes(spark.createDataFrame(pages, "url string, html string"), docs, labels)
    assert sorted(map(tuple, found.collect())) == [("a.com", True), ("b.com", True), ("d.com", True)]


def test_prior_weighs_less_the_more_hosts_differ(spark):
    draw = np.random.default_rng(1)

    def strength(weight):
        rates = draw.beta(0.3 * weight, 0.7 * weight, 4000)
        rows = [(int(n), int(draw.binomial(n, p))) for n, p in zip(draw.integers(1, 60, 4000), rates)]
        return url_reputation.prior_strength(spark.createDataFrame(rows, "n long, k long"))

    assert 4 < strength(5) < 6.2 and 24 < strength(30) < 38
    assert url_reputation.prior_strength(spark.createDataFrame([(9, 3)], "n long, k long")) == 1000.0


def test_domains_below_country_suffixes_stand_apart(spark):
    outcomes = spark.createDataFrame([("a.bad.co.uk", True)] * 60 + [("fine.co.uk", False)] * 60, "host string, bad boolean")
    pages = spark.createDataFrame([("http://b.bad.co.uk/",), ("http://www.fine.co.uk/",)], "url string")
    assert [r["verdict"] for r in judge_urls(pages, outcomes, []).orderBy("host").collect()] == ["block", "allow"]


def test_new_words_are_found_without_going_through_all_remembered(bpe):
    class Remembered(UnitEncoder):
        def __iter__(self):
            raise AssertionError("went through all words")

    encoder, texts = Remembered(bpe), ["one two, three!", "two? one… it's <b> a_b.", "", " .. x  y"]
    for _ in range(2):
        ids, ends = encoder.encode_all(pyarrow.array(texts), 0)
        for text, start, end in zip(texts, ends, ends[1:]):
            assert ids[start:end].tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
