"""Columns of the corpus jobs against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sewaflow.llm import queries

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdeéß漢", k=DRAW.randint(1, 6))) for _ in range(500)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


LONG = prose(300)
ITEM = prose(15)
TEXTS = [
    None, "", " \t\r\n", "One", "one TWO", LONG, LONG, LONG + " tail", LONG.replace(" ", "\n", 3), f"{ITEM} {prose(20)}", f"{ITEM} {prose(900)}",
    *(prose(DRAW.randint(1, 120)) for _ in range(150)),
]
SOURCES = [DRAW.choice(["b", "a", "Z", "é", None]) for _ in TEXTS]
VECTORS = [[math.cos(math.radians(a)), math.sin(math.radians(a)), 0.0] for a in (0, 13, 26, 39, 90, 91, 90, 180)] + [None, [0.0] * 3]


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, s, "en" if i % 3 else None) for i, (t, s) in enumerate(zip(TEXTS, SOURCES, strict=True))]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"),
        "embeddings": spark.createDataFrame(list(enumerate(VECTORS)), "vec_id long, embedding array<double>"),
        "benchmark": spark.createDataFrame([(10, ITEM), (9, ITEM + " end")], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def smallest_reachable(n, linked):
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if group[b] < group[a] and linked(a, b):
                    group[a], changed = group[b], True
    return group


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_fingerprints(spark, source_dir):
    marks = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        marks.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = smallest_reachable(len(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    found = queries.near_duplicate_documents(spark, source_dir).collect()
    assert sorted(map(tuple, found)) == [(i, f"{m:016x}", group[i]) for i, m in enumerate(marks)]


def test_mix(spark, source_dir):
    """Targets by repeated sharing; copies by what systematic sampling promises for every stretch of lengths."""
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    totals = Counter()
    for source, size in zip(SOURCES, sizes, strict=True):
        totals[source] += size
    order = [*sorted(s for s in totals if s is not None), None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left, open_ = {}, sum(totals.values()), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * totals[s]}
        targets |= {s: 3 * totals[s] for s in full} if full else share
        left -= sum(3 * totals[s] for s in full)
        open_ = open_ - full if full else set()

    found = {r.doc_id: r for r in queries.mixed_sources(spark, source_dir).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    lengths = defaultdict(lambda: defaultdict(list))
    for i, r in found.items():
        assert (r["size"], r.source_size) == (sizes[i], totals[SOURCES[i]])
        assert r.target == pytest.approx(targets[SOURCES[i]])
        if sizes[i]:
            assert r.taken % sizes[i] == 0
            lengths[SOURCES[i]][int(4 * math.log2(sizes[i] + 1))].append(r.taken // sizes[i])
    for source, classes in lengths.items():
        each = targets[source] / totals[source]
        for copies in classes.values():
            assert set(copies) <= {math.floor(each), math.ceil(each)}
            assert abs(sum(copies) - each * len(copies)) < 1 + 1e-9


def test_token_totals(spark, source_dir):
    """The same vocabulary, read by another library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = defaultdict(lambda: [0, 0])
    for i, (text, source) in enumerate(zip(TEXTS, SOURCES, strict=True)):
        total = want[source, "en" if i % 3 else None]
        total[0] += 1
        total[1] += len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    found = queries.corpus_tokens(spark, source_dir).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in found} == want


def test_vector_groups(spark, source_dir):
    def linked(a, b):
        usable = VECTORS[a] and VECTORS[b] and any(VECTORS[a]) and any(VECTORS[b])
        return bool(usable) and sum(x * y for x, y in zip(VECTORS[a], VECTORS[b], strict=True)) >= 0.95

    n = len(VECTORS)
    group = smallest_reachable(n, linked)
    want = [(i, sum(linked(i, j) for j in range(n) if j != i), group[i], group[i] == i) for i in range(n)]
    assert sorted(map(tuple, queries.near_duplicate_vectors(spark, source_dir).collect())) == want
    assert group[3] == 0 and not linked(0, 3)


def test_digests_of_kept_text(spark, source_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = {0: "", 1: "", 5: LONG, 6: ""}
    for job, tail in ((queries.repeated_substrings, " tail"), (queries.repeated_passages, "tail")):
        found = {r.doc_id: r.kept_sha256 for r in job(spark, source_dir).where(F.col("doc_id") < 8).collect()}
        assert {i: found[i] for i in (*wanted, 7)} == {i: digest(t) for i, t in (wanted | {7: tail}).items()}


def test_contamination_columns(spark, source_dir):
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, source_dir).collect()}
    both = hashlib.sha256(b"10,9").hexdigest()
    assert (found[9].n_items, found[9].items_sha256, found[9].contaminated) == (2, both, True)
    assert (found[10].n_items, found[10].items_sha256, found[10].contaminated) == (2, both, False)
    assert (found[0].n_words, found[0].n_items, found[0].items_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())
