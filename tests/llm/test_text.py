"""Scoring, extraction, decontamination, mixing and token totals. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import time

import pytest

from sewaflow.llm import queries
from sewaflow.llm.contamination import find_contamination
from sewaflow.llm.html import main_text
from sewaflow.llm.mixing import mix_sources, source_targets
from sewaflow.llm.quality import fit_quality, score_quality
from sewaflow.llm.tokens import commit_changes, token_counts, token_totals
from sewaflow.llm.toxicity import Lexicon, _measures, fit_toxicity, score_toxicity

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(3)


def test_contamination(spark):
    item = " ".join(f"w{i}" for i in range(20))
    twice = "the the the the the the the the the the the the the the"
    items = [(1, item), (10, "Short, item!"), (2, twice), (3, None), (4, "..."), (None, "lost"), (1, item)]
    texts = [None, "", item.upper(), f"a {item[:40]} b", f"É {item} tail " * 3, "a short item. " + "z " * 100, twice + " the", "a the b", item]
    found = {r.doc_id: r for r in find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = WORD.findall((text or "").encode().lower()), set(), set()
        for item_id, phrase in items:
            parts = WORD.findall((phrase or "").encode().lower()) if item_id is not None else []
            n = min(13, len(parts))
            for at in range(len(words) - n + 1) if n else ():
                if any(words[at : at + n] == parts[j : j + n] for j in range(len(parts) - n + 1)):
                    hit |= set(range(at, at + n))
                    ids.add(str(item_id))
        got = found[i]
        assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(ids))
        assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_proximity(spark):
    """Items whose words all lie within twice their length, in any order, against a search of every stretch."""
    draw = random.Random(3)
    items = [(7, "red blue"), (8, "red blue green"), (9, "red unseen"), (10, "red"), (11, "one red two blue red"), (12, "a a")]
    texts = ["red blue", "red a b c blue", "blue red", "red", None, "green blue a a red", "blue two a red one"]
    texts += [" ".join(draw.choices(["red", "blue", "green", "one", "two", *"abcdef"], k=draw.randrange(60))) for _ in range(60)]
    found = find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        words, want = (texts[r.doc_id] or "").split(), set()
        for item_id, phrase in items:
            parts = phrase.split()
            if len(set(parts)) > 1 and any(set(parts) <= set(words[at : at + 2 * len(parts)]) for at in range(len(words))):
                want.add(str(item_id))
        assert set(r.near_items) == want


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), ("c", 50), (None, 40), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights a 1, b 2, c 3, d 1, null 2: b, c, d and null stop at their limits; a takes what is left.
    assert got == {"a": 700.0, "b": 30.0, "c": 150.0, "d": 0.0, None: 120.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    data = [(i, "w " * (i % 37), ["a", "b", None][i % 3] if i % 2 else "a", 1) for i in range(3000)]
    docs = spark.createDataFrame([*data, (3000, None, "e", 1)], "doc_id long, text string, source string, size int")
    first, again = ({r.doc_id: r for r in mix_sources(docs.repartition(n)).collect()} for n in (2, 7))
    assert first == again and len(first) == 3001
    for source in ("a", "b", None):
        mine = [first[i] for i, _, s, _ in data if s == source]
        assert sum(r.copies * r["size"] for r in mine) == pytest.approx(mine[0].target, rel=0.02)
    assert max(r.copies for r in first.values()) <= 3


def test_token_totals_follow_changes_once(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "source string, lang string, text string, sign int"
    batches = {
        "1": [("a", "en", "one two three", 1), ("a", "en", "one", 1), (None, None, None, 1)],
        "2": [("a", "en", "one two three", -1), ("a", "en", "one two", 1), (None, None, None, -1)],
    }
    for name in ("1", "2", "1", "2"):
        commit_changes(spark.createDataFrame(batches[name], schema), str(tmp_path), name, ranks)
    got = [(r.source, r.lang, r.documents, r.tokens) for r in token_totals(spark, str(tmp_path)).collect()]
    assert got == [("a", "en", 2, 3)]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div class="cookie-notice">We use cookies.</div>
<nav><ul><li><a href="/">Home</a></li></ul></nav>{}<div id="comments"><p>First!</p></div><footer>&copy; me</footer></body>"""

LINKS = "<ul>" + "".join(f"<li><a href='#'>{i}</a></li>" for i in range(1, 5)) + "</ul>"


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Title</h1><p>A &amp;\n <b>b</b>old<br>line<p>Ti.<p>End</article>", "Title\nA & bold line\nTi.\nEnd"),
    ("<h1>Title</h1><p>Some running text here.</p><p>Ti.</p>", "Title\nSome running text here.\nTi."),
    ("<div>" + "<a href='#'>link</a><br>" * 2 + "</div><form>Name</form>", ""),
    (f"<article><h1><a>Title</a></h1>{LINKS}<p>Text</p>{LINKS}</article>", "Title\n1\n2\n3\n4\nText\n1\n2\n3\n4"),
    (f"{LINKS}<h1><a>Title</a></h1>{LINKS}<p>Some text</p>{LINKS}<p>More</p><p><a>Last</a></p>{LINKS}",
     "Title\n1\n2\n3\n4\nSome text\n1\n2\n3\n4\nMore\nLast"),
    ("<div class='layout has-sidebar'><article>Text</article></div>", "Text"),
    ("<div class='no-sidebar comments-open page-with-left-nav'><p>Text</p></div>", "Text"),
    ("<div class='sidebar widget'><article>Text<div class='share'>Share</div></article></div>", "Text"),
    ("<div id=sidebar><main>Text</main></div><div class=related><article>Other</article></div>", "Text"),
    ("<article>Text</article><div class='comments'><article>Mine</article></div>", "Text"),
    ("<article><p class=notice>No<p>A <span class='ad'>no <b>no</b></span>b<ins class=adsbygoogle>No</ins></article>", "A b"),
    ("<article>Text<figure id=promo>No</figure>More</article>", "Text\nMore"),
    ("<article><ul><li class=ad>No<li>Yes</ul><blockquote class='comment'><p>No</p>No</blockquote>Text</article>", "Yes\nText"),
    ("<article><a class=ad><div>No</a>Yes</div><table><tr><td class=ad>No</div>No<td>Cell</table>Text</article>", "Yes\nCell\nText"),
    ("<article><h2 id=related-work>Related</h2><pre>a <span class='comment'># b</span></pre></article>", "Related\na # b"),
    ("<article>Text<article class='comment'>No</article></article>", "Text"),
    ("<p>A longer text.</p><div class='related'><article>Other</article></div>", "A longer text."),
])
def test_main_text(body, text):
    assert main_text(PAGE.format(body)) == text


def test_main_text_of_nothing():
    assert [main_text(x) for x in (None, "", "<p>", "<!-- open")] == [""] * 4


def test_lexicon_sees_through_disguises(spark):
    texts = [None, "", "a fine day", "you 1D10T", "уоu іdіоt!", "a clown fish", "a clown", "idiot " + "fine " * 5000]
    lexicon = Lexicon({"idiot": 3.0, "ciown": 3.0}, ("ciown fish",))
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), lexicon).collect()}
    assert [scores[i] > 0.7 for i in range(7)] == [False, False, False, True, True, False, True]
    assert scores[2] < scores[7] < scores[3]


def test_lexicon_learns_short_words(spark):
    kinds = ["you there", "you sot", "sots oil 507", "oi there"]  # made up for the test; every other one is toxic
    learned = documents(spark, [kinds[i % 4] for i in range(80)])
    lexicon = fit_toxicity(learned, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, label int"))
    texts = ["a sot", "a S0T!", "oi you", "sots", "oil", "507"]
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, texts), lexicon).collect()}
    assert [scores[i] > 0.7 for i in range(6)] == [True, True, True, False, False, False]


@pytest.mark.parametrize("job, name, least", [
    (queries.document_quality_scores, "quality", 0.97), (queries.document_toxicity_scores, "toxic", 0.93),
])
def test_classifiers_on_held_out_labels(spark, data_root, job, name, least):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    found = job(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r[name] for r in found) >= least * len(found)


def test_quality_threshold_parts_all_labelled_documents(spark):
    docs = documents(spark, ["word " * (i + 1) + "!!!" for i in range(300)])
    labels = spark.createDataFrame([(i, int(i * 37 % 300 + i > 250)) for i in range(300)], "doc_id long, label int")
    scores = score_quality(docs, fit_quality(docs, labels, sample=40)).collect()
    assert sum(r.score < 0.5 for r in scores) == labels.where("label = 0").count()


def test_classifiers_without_labels(spark):
    docs, labels = documents(spark, [None, "text"]), spark.createDataFrame([], "doc_id long, label int")
    assert {r.score > 0.5 for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {True}
    assert {r.score > 0.5 for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {False}


def test_long_white_space_is_counted(spark, tmp_path):
    """Token counts of texts around long runs equal those of their parts."""
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    texts = ["a" + " " * 5_000_000 + "b", "\n" * 1_000_000, None]
    table = spark.createDataFrame([("s", "en", 1, t) for t in texts], "source string, lang string, sign int, text string")
    assert [r.tokens for r in token_counts(table, str(ranks)).collect()] == [5_000_002, 1_000_000, 0]


@pytest.mark.parametrize("page", ["<a " * 300_000, "<script " * 100_000, "</ " * 300_000, "<b>" * 20_000 + "</i>" * 20_000, "<div>" * 20_000 + "</p>" * 20_000])
def test_broken_markup_takes_no_longer(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5


def test_text_surges_and_dives():
    body = "".join(f"<div>{'A long line of the text itself. ' * 8}{i}</div>" for i in range(5))
    page = f"<div>Best news in town</div><h1>Title</h1>{body}<div>All rights reserved</div>"
    assert main_text(page).split("\n")[0] == "Title" and main_text(page).endswith("4")


@pytest.mark.parametrize("label", ["share-price-report", "legal-notice"])
def test_no_label_empties_a_page(label):
    text = "A sentence of the whole text. " * 20
    assert main_text(f'<div class="{label}"><p>{text}</p></div>') == text.strip()


def test_overlapping_exceptions():
    lexicon = Lexicon({"bad": 1.0}, ("c d", "bad c d e"))
    assert _measures("a bad c d e f", lexicon.matcher()) == (0.0, 0.0)
    assert _measures("a bad c d f", lexicon.matcher())[0] > 0
