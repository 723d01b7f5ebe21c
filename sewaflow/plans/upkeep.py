"""Jobs that keep the firm's tables in order: closing events, restoring lost invoices, keeping the order book's history.

Each writes its tables as one version that becomes current when all are complete. Inputs
are never changed, and a run after a stopped one starts from the same inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sewaflow.functions.parse import strip
from sewaflow.functions.positions import with_positions
from sewaflow.operators import cleaning, ledger, sales
from sewaflow.plans.exports import REPORT_AS_OF, Exports
from sewaflow.plans.reports import write_sales_dashboard
from sewaflow.sources.sinks import Publication, append_run, appended
from sewaflow.sources.tables import new_run_dir

_INVOICE_NUMBER = r"^R-[0-9]{7,}\z"


def close_events(spark: SparkSession, source_dir: str, as_of: dt.date = REPORT_AS_OF.date(), out_dir: str | None = None) -> DataFrame:
    """Settle and close the open events that ended before ``as_of``, and archive their postings.

    Writes the new event table, the final balances of the closed events' accounts, the
    archive, and the running ledger with all other postings. Returns one row per closed event.
    """
    x = Exports(spark, source_dir)
    pub = Publication(spark, out_dir or new_run_dir(spark, "close_events"))
    ended = pub.write("closed", ledger.open_events(x.events).where(F.col("end_date") < F.lit(as_of)).select("event_id", "end_date"))
    closed = spark.read.parquet(ended)
    ids = closed.select("event_id").withColumn("_closed", F.lit(True))
    balances = ledger.account_balances(x.events, x.ledger(*ledger.ROLLUP_COLUMNS)).join(closed.select("event_id"), "event_id", "left_semi")
    events, postings = x.raw("event_list"), x.raw("event_txns").distinct()
    status = F.when(F.col("_closed") & (F.col("status") == "active"), F.lit("closed")).otherwise(F.col("status"))
    written = pub.write_many({
        "balances": balances,
        "event_list": events.join(ids, "event_id", "left").withColumn("status", status).select(events.columns),
        "archive": postings.join(closed.select("event_id"), "event_id", "left_semi").select(postings.columns),
        "event_txns": postings.join(closed.select("event_id"), "event_id", "left_anti").select(postings.columns),
    })
    pub.commit()
    overdrawn = F.sort_array(F.collect_list(F.when(F.col("negative"), F.struct("for_account"))))
    settled = spark.read.parquet(written["balances"]).groupBy("event_id").agg(
        F.sum("balance").alias("balance"), F.transform(overdrawn, lambda a: a["for_account"]).alias("overdrawn")
    )
    archived = spark.read.parquet(written["archive"]).groupBy("event_id").agg(F.count("*").alias("archived"))
    return closed.join(settled, "event_id", "left").join(archived, "event_id", "left").select(
        "event_id", "end_date", F.coalesce("balance", F.lit(0)).cast("decimal(38,2)").alias("balance"),
        F.coalesce("overdrawn", F.array().cast("array<string>")).alias("overdrawn"), F.coalesce("archived", F.lit(0)).alias("archived"),
    )


def lost_documents(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Order-book rows whose quotation number and invoice number both are in no row of the invoice sheet.

    Rows without a quotation number are not lost; only well-formed invoice numbers count.
    """

    def keys(sheet: DataFrame) -> DataFrame:
        invoice = strip("invoice_num")
        return sheet.withColumns({"_q": strip("quotation_num"), "_i": F.when(invoice.rlike(_INVOICE_NUMBER), invoice)})

    there = keys(invoices)
    missing = keys(orders).where("_q != ''").join(there.select("_q").distinct(), "_q", "left_anti")
    return missing.join(there.select("_i").distinct(), "_i", "left_anti").select(orders.columns)


def repair_document_tables(spark: SparkSession, source_dir: str, as_of: dt.datetime = REPORT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Add the order book's lost documents to the invoices, and publish the sales reports anew.

    Returns the restored documents with their old and new sheet rows.
    """
    x = Exports(spark, source_dir)
    pub = Publication(spark, out_dir or new_run_dir(spark, "repair_document_tables"))
    orders, invoices = x.raw("order_list"), x.raw("invoice_list")
    top = invoices.agg(F.coalesce(F.max("sheet_row"), F.lit(0))).first()[0]
    numbered = with_positions(lost_documents(orders, invoices), ["sheet_row"], name="new_row_id", start=top + 1)
    lost = spark.read.parquet(pub.write("restored", numbered))
    given = {"sheet_row": F.col("new_row_id"), "TYPE": F.lit("INV-R")}
    cells = [
        (given[c] if c in given else F.col(c) if c in orders.columns else F.lit(None)).cast(invoices.schema[c].dataType).alias(c)
        for c in invoices.columns
    ]
    completed = spark.read.parquet(pub.write("invoice_list", invoices.unionByName(lost.select(*cells))))
    write_sales_dashboard(pub, sales.rental_invoices(cleaning.clean_invoice_list(completed)), as_of, prefix="sales_dashboard/")
    pub.commit()
    return lost.select(F.col("sheet_row").alias("row_id"), "new_row_id", "quotation_num", "type_status", "total")


# What the history adds to a sheet's columns: a change either starts a version or, if ``gone``, ends one for good.
_CHANGE = ("version", "changed", "gone", "digest")


def _digest(columns: list[str]) -> Column:
    """SHA-256 of a row's cells, each after its length, so that only equal rows agree."""
    texts = [F.col(c).cast("string") for c in sorted(columns)]
    cells = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def _versions(changes: DataFrame, key: str) -> DataFrame:
    """Every version in the changes; each is valid until the next change of its row."""
    later = F.lead("changed").over(Window.partitionBy(key).orderBy("version", "gone"))
    cells = [c for c in changes.columns if c not in _CHANGE]
    return changes.withColumn("valid_to", later).where("not gone").select(
        *cells, "version", F.col("changed").alias("valid_from"), "valid_to"
    )


def add_to_history(export: DataFrame, day: dt.date, out_dir: str, key: str = "sheet_row") -> DataFrame:
    """Add a sheet's export of ``day`` to its lasting history in ``out_dir``; returns the whole history.

    The history keeps every column of every version of a row, with ``version`` (from 1),
    ``valid_from`` and ``valid_to``, the days of the exports that first showed it and first did
    not. A version ends when a cell changes or the row is gone. Adding the latest export
    again changes nothing; exports come in the order of their days.

    It is stored as changes, so an export adds only the rows that differ from the one
    before. These are told by digests; whole rows of the history are not read for it.
    """
    spark, path = export.sparkSession, f"{out_dir}/changes"
    known = appended(spark, path)
    now = export.dropDuplicates([key])
    started = {"changed": F.lit(day), "digest": _digest(export.columns)}
    if known is None:
        changes = now.withColumns({"version": F.lit(1), "gone": F.lit(False), **started})
    else:
        if set(known.columns) != {*export.columns, *_CHANGE}:
            raise ValueError("the export's columns are not those of the history")
        latest = F.max(F.struct("version", "gone", "digest")).alias("_last")
        last = known.groupBy(F.col(key).alias("_key")).agg(latest).select("_key", "_last.*")
        both = now.withColumn("_digest", started["digest"]).join(last, F.col(key) == F.col("_key"), "full")
        gone = F.col("_digest").isNull()
        changes = both.where(F.when(gone, ~F.col("gone")).otherwise(~F.col("_digest").eqNullSafe(F.col("digest")))).withColumns({
            key: F.coalesce(key, "_key"), "version": F.coalesce("version", F.lit(0)) + F.when(gone, 0).otherwise(1),
            "changed": F.lit(day), "gone": gone, "digest": F.col("_digest"),
        })
    append_run(changes.select(*export.columns, *_CHANGE), path)
    return _versions(appended(spark, path), key)
