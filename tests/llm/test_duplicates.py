"""Repeat and near-duplicate operators against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sewaflow.llm.links import components
from sewaflow.llm.passages import remove_repeated_passages
from sewaflow.llm.simhash import fingerprint, near_duplicates
from sewaflow.llm.substrings import remove_repeated_substrings
from sewaflow.llm.vectors import near_vectors

SCHEMA = "doc_id long, text string, marks string, key int"


def reachable(nodes, linked):
    """Smallest node reachable from each node, by repeated search."""
    group = {}
    for start in sorted(nodes):
        todo = [start] if start not in group else []
        while todo:
            node = todo.pop()
            if node not in group:
                group[node] = start
                todo += [n for n in nodes if linked(node, n)]
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé漢") for _ in range(draw.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, long = prose(70), prose(400)
    odd = [None, "", " \t\n", "one", "x" * 99, "x" * 100, "x" * 101, "ab" * 300, "same word " * 90]
    copies = [long, long, long + " tail", "head " + long, shared, f"{prose(30)} {shared} {prose(30)}", f"{prose(9)}\n{shared}"]
    return dict(enumerate([*odd, *copies, *(prose(draw.randint(1, 200)) for _ in range(12)), shared * 3]))


def rows(spark, texts):
    """The documents in several partitions, with columns named like the operators' own."""
    data = [(i, t, "other", 1) for i, t in reversed(texts.items())]
    return spark.createDataFrame([*data, (None, "no id", None, None)], SCHEMA).repartition(4)


def test_repeated_substrings(spark, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                cut[at : at + 100] = True
            seen.add(data[at : at + 100])
        spans = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        want[i] = (len(data), int(cut.sum()), spans, bytes(b for b, c in zip(data, cut) if not c))
    for gram in (40, 99):
        found = remove_repeated_substrings(rows(spark, texts), 100, gram).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_repeated_passages(spark, texts):
    first, want = {}, {}
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, found in words.items():
        cut = np.zeros(len(found), bool)
        for at in range(len(found) - 49):
            if first.setdefault(tuple(found[at : at + 50]), i) < i:
                cut[at : at + 50] = True
        want[i] = (len(found), int(cut.sum()), b" ".join(w for w, c in zip(found, cut) if not c).decode())
    found = remove_repeated_passages(rows(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


def test_near_duplicates_chain_over_three_bits(spark, texts):
    marks = {i: fingerprint((t or "").encode()) for i, t in texts.items()}
    group = reachable(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3 or marks[a] == marks[b])
    found = near_duplicates(rows(spark, texts)).collect()
    assert {r.doc_id: (r.simhash, r.component_id) for r in found} == {i: (marks[i], group[i]) for i in marks}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(50, 60)]
    found = components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    want = {i: 10 for i in range(10, 41)} | {i: 50 for i in [*range(50, 60), 100]}
    assert {r.node: r.component for r in found} == want


def test_near_vectors_and_unusable_ones(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 16))
    good = [c + draw.normal(size=16) * 0.08 for c in centres for _ in range(5)] + [centres[0], centres[0], centres[0] * 2]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    data = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*good, *odd])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(good) / np.linalg.norm(good, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert sum(found[i].n_links for i in range(len(good))) >= 0.9 * (near.sum() - len(good))
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(len(good)))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(good), len(data)))


@pytest.mark.parametrize("job", [remove_repeated_substrings, remove_repeated_passages, near_duplicates])
def test_no_documents(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("job", [remove_repeated_substrings, remove_repeated_passages, near_duplicates])
@pytest.mark.parametrize("partitions", [1, 5])
def test_repeated_rows_are_one_document(spark, texts, job, partitions):
    once = rows(spark, texts)
    found = job(once.unionByName(once).repartition(partitions)).collect()
    assert sorted(found) == sorted([r for r in job(once).collect() for _ in "12"])


def test_repeated_vectors_are_one(spark):
    data = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None)]
    found = near_vectors(spark.createDataFrame(data * 2, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == sorted([(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)] * 2)
