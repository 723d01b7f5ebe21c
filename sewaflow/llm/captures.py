"""Histories of web captures in global order, merged from the sorted runs of many archives."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.llm.archives import CAPTURE
from sewaflow.llm.tables import stored

_ORDER = ("url_key", "moment", "page_id")
# Keys that go to the driver to divide the whole order; a bounded number.
_SAMPLE = 50_000


def url_key(url: str | None) -> str:
    """An address with its host turned round, so that the pages of a site sort together.

    ``https://www.news.example.org/a?b`` gives ``org,example,news)/a?b``. Scheme, leading ``www``
    and what follows a ``#`` do not count. Without an address the key is empty.
    """
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def merge_order(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """Run and place of every entry of sorted ``runs``, in order; equal entries by run.

    A loser tree: each inner node keeps the loser of the match below it, so that the next
    winner takes one match on each level, whatever the number of runs.
    """
    count, places = len(runs), [0] * len(runs)

    def head(run: int) -> tuple:
        place = places[run]
        return (0, runs[run][place], run) if place < len(runs[run]) else (1, run)

    winners = [*[()] * count, *map(head, range(count))]
    losers: list[tuple] = [()] * count
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1] if count else (1,)
    while not best[0]:
        run = best[-1]
        yield run, places[run]
        places[run] += 1
        best, node = head(run), (count + run) // 2
        while node:
            if losers[node] < best:
                best, losers[node] = losers[node], best
            node //= 2


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _keys(table: pa.Table) -> list[tuple]:
    return list(zip(*(table.column(c).to_pylist() for c in _ORDER), strict=True))


def _sorted_runs(captures: DataFrame, most: int, samples: int) -> DataFrame:
    """The captures as sorted runs of about ``most``, with evenly spaced ``keys`` from each."""

    def sort(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        table = table.append_column("url_key", pa.array(map(url_key, table.column("url").to_pylist()), pa.string()))
        table = table.append_column("moment", table.column("captured_at").cast(pa.int64()))
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in _ORDER]))
        keys = [dict(zip(_ORDER, k, strict=True)) for k in _keys(table)[:: max(1, len(table) // samples)]]
        return pa.RecordBatch.from_pylist([{"keys": keys, "n": len(table), "run": _packed(table)}], schema=schema)

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in source:
            held.append(batch)
            if sum(b.num_rows for b in held) >= most:
                yield sort(held)
                held = []
        if sum(b.num_rows for b in held):
            yield sort(held)

    key = pa.struct([("url_key", pa.string()), ("moment", pa.int64()), ("page_id", pa.int64())])
    schema = pa.schema([("keys", pa.list_(key)), ("n", pa.int64()), ("run", pa.binary())])
    return captures.mapInArrow(rows, "keys array<struct<url_key string, moment long, page_id long>>, n long, run binary")


def _limits(runs: DataFrame, most: int) -> list[tuple]:
    """Keys that divide all captures into ranges of about ``most``."""
    ranges = (runs.agg(F.sum("n")).first()[0] or 0) // most + 1
    keys = runs.select(F.explode("keys").alias("key")).select("key.*")
    found = sorted(tuple(r) for r in keys.orderBy(F.xxhash64(*keys.columns)).limit(_SAMPLE).collect())
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)}) if found else []


def capture_histories(captures: DataFrame, most: int = 200_000, samples: int = 100) -> DataFrame:
    """The captures of many archives ordered by address, then time: the rows of each site and page stand together.

    ``captures`` are rows of ``read_archives``. They are first sorted in runs of about ``most``,
    as they come from the archives. The runs are cut at keys that divide the whole into ranges
    of about ``most`` captures, and each range merges its pieces of all runs. A page captured very often is divided by time
    and ``page_id``. Returns the columns of ``captures`` after ``url_key``, partitions in order.
    """
    runs = stored(_sorted_runs(captures, most, samples), "capture-runs")
    limits = _limits(runs, most)

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for run in batch.column("run"):
                table = pa.ipc.open_stream(run.as_py()).read_all()
                keys = _keys(table)
                edges = [0, *(bisect_left(keys, limit) for limit in limits), len(keys)]
                pieces = [(i, _packed(table.slice(a, b - a))) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in pieces], pa.int32()), pa.array([p for _, p in pieces], pa.binary())], names=["range", "piece"]
                )

    def merge(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((r, p) for batch in source for r, p in zip(batch.column("range").to_pylist(), batch.column("piece"), strict=True))
        for _, group in groupby(pieces, lambda x: x[0]):
            tables = [pa.ipc.open_stream(p.as_py()).read_all() for _, p in group]
            starts = [0]
            for table in tables:
                starts.append(starts[-1] + len(table))
            order = [starts[run] + place for run, place in merge_order([_keys(t) for t in tables])]
            yield from pa.concat_tables(tables).select(names).take(order).combine_chunks().to_batches()

    names = ["url_key", *captures.columns]
    ranged = runs.select("run").mapInArrow(cut, "range int, piece binary").repartitionByRange("range").sortWithinPartitions("range")
    return ranged.mapInArrow(merge, f"url_key string, {CAPTURE}")
