"""Hard negatives, web archives and collocations against plain Python versions, on small rows made for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sewaflow.llm import collocations as mining
from sewaflow.llm.archives import read_archives, write_archives
from sewaflow.llm.captures import capture_histories, merge_order, url_key
from sewaflow.llm.collocations import collocations
from sewaflow.llm.negatives import hard_negatives


def test_hard_negatives(spark):
    random.seed(5)
    near = [[random.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 3, [x + random.gauss(0, 0.3) for x in near[i % 4]]) for i in range(300)]
    rows += [(300 + i, i % 3, near[0]) for i in range(30)]  # ties
    odd = [(None, 1, [1.0]), (900, None, [1.0]), (901, 1, None), (902, 1, [float("nan")]), (903, 1, [None]), (904, 2, []), (0, *rows[0][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, tile string")
    got = {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, tile_rows=50).collect()}

    everyone = [*rows, (904, 2, [])]
    points = {i: np.floor(np.array([*v, *[0.0] * (6 - len(v))]) * 256).astype(np.int64) for i, _, v in everyone}
    labels = {i: label for i, label, _ in everyone}
    want = set()
    for a in (i for i in points if i % 10 == 0):
        order = sorted((-int(p @ points[a]), i) for i, p in points.items() if i != a)
        for positive, p in [(i, -s) for s, i in order if labels[i] == labels[a]][:5]:
            hard = [(i, -s) for s, i in order if labels[i] != labels[a] and 80 * p <= -100 * s <= 100 * p][:5]
            want |= {(a, p_id, n, i, p, s) for n, (i, s) in enumerate(hard, 1) for p_id in [positive]}
    assert got == want and len(want) > 100
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_merge_order():
    random.seed(2)
    for runs in ([], [[]], [[3]], [sorted(random.choices(range(20), k=random.randrange(9))) for _ in range(7)]):
        entries = sorted((key, run, place) for run, keys in enumerate(runs) for place, key in enumerate(keys))
        assert list(merge_order(runs)) == [(run, place) for _, run, place in entries]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é\r\n\r\n<p>" * 300
    pages = [
        (1, "https://www.a.example/x?q=1", long), (2, "http://b.example/", "short"), (3, "http://b.example/", "short"),
        (7, "http://a.example/ü z", long), (5, None, long), (6, "http://[broken", None), (7, "http://a.example/ü z", long), (None, "u", "t"),
    ]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    write_archives(table, f"{tmp_path}/archives", archive_bytes=4000)
    rows = capture_histories(read_archives(spark, f"{tmp_path}/archives"), most=2, samples=2).collect()
    sha1 = {i: hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in pages}
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    size = {i: len((h or "").encode()) for i, _, h in pages}
    refers = {1: 7, 5: 7}
    assert got == sorted((i, size[i], sha1[i], "revisit" if i in refers else "response", refers.get(i)) for i, *_ in pages if i)
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    one = next(r for r in rows if r.page_id == 1)
    with open(one.archive.removeprefix("file:"), "rb") as f:
        f.seek(one.offset)
        record = gzip.decompress(f.read(one.length))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: revisit") and b"WARC-Refers-To: <urn:page:7>" in record
    empty = f"{tmp_path}/empty"
    write_archives(table.limit(0), empty)
    assert capture_histories(read_archives(spark, empty)).count() == 0


def test_url_keys():
    assert url_key("https://www.News.example.org:80/A?b#c") == "org,example,news)/a?b"
    assert url_key(None) == "" and url_key("http://x.example") == "example,x)/"


def test_collocations(spark):
    random.seed(9)
    words = [*"abcdefgh", "New", "york", "ß"]
    texts = [" ".join(random.choices(words, k=random.randrange(40))).replace("a b", "New york\tcity") for _ in range(300)]
    texts += ["the same passage, told again and again. " * 3 + texts[0]] * 20 + ["a " * 3000, None, "", " .;\n"]
    rows = [(t, [None, "en"][i % 2], 1) for i, t in enumerate(texts)]
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, "text string, lang string, n int"), least=12, most=60).collect()]

    want = []
    for lang in ("und", "en"):
        counts: Counter[tuple[str, ...]] = Counter()
        for text, own, _ in rows:
            for piece in re.split("[.,;:!?\n]", (text or "").replace("N", "n")) if (own or "und") == lang else ():
                w = [x for x in re.split("[ \t]", piece) if x]
                counts.update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        kept = {p: c for p, c in counts.items() if c >= 12}
        inside = {p[i : i + k] for p, c in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if c >= kept[p[i : i + k]]}
        scored = []
        for p, a in kept.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n // (kept[p[:k]] * kept[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), kept[p[:k]], kept[p[k:]]))
        want += [(lang, i, p, -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:60], 1)]
    assert sorted(got) == sorted(want) and len(want) > 60


def test_counts_are_added_up_within_a_task(spark, monkeypatch):
    monkeypatch.setattr(mining, "_TOKENS", 1)
    chunks = spark.range(0, 25_000, 1, 1).selectExpr("'en' AS lang", "true AS last", "binary('so it goes') AS chunk", "2L AS n")

    def words(c):
        return pa.RecordBatch.from_arrays([pa.array(c.tokens[:3]), pa.array([int(c.times.sum()) // 3] * 3)], names=["word", "n"])

    rows = mining._grouped(chunks, 1, words, "word binary, n long").collect()
    assert sorted((bytes(r.word), r.n) for r in rows) == [(w, 50_000) for w in (b"goes", b"it", b"so")]
