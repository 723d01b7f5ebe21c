"""sewaflow: Spark jobs for an equipment-rental firm and its event cash ledger.

The package turns raw spreadsheet exports (all-text sheets) into typed tables and
computes stock availability, pricing and numbering of quotations, confirmation of
invoices, sales and receivable reports, delivery calendars and event cash-flow
reports as DataFrame and Structured Streaming jobs over whole tables.

Layout:
    functions/  column expressions (text cleaning, parsing, formatting)
    sources/    reading sheet exports and writing tables
    operators/  DataFrame -> DataFrame operators, grouped by business area
    plans/      jobs that read a folder of exports and run operators on them
    streaming/  Structured Streaming versions of the ledger jobs
"""

__version__ = "0.1.0"
