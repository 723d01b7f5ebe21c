"""DuckDB statements that state what a job returns, used to test the Spark jobs.

Each ``NAME.sql`` file beside this module computes the result of the job of the
same name over the export tables, registered as views under their file stems
(``invoice_list``, ``stock_list`` ...). The files use a few shorthands for the
sheet parsing rules, expanded here into plain DuckDB SQL:

``@strip(x)``  x without leading and trailing white space
``@money(x)``  plain decimal text as DECIMAL(18,2), else NULL
``@date(x)``   stripped ``yyyy-MM-dd`` or ``d-MMM-yyyy`` text as DATE, else NULL
``@pdate(x)``  stripped ``yyyy-MM-dd`` text as DATE, else NULL
``@ts(x)``     ``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP, else NULL
``@include(name)``  the statement of another job, as a parenthesised subquery
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_SHORTHANDS = {
    "strip": "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')",
    "money": "(CASE WHEN regexp_full_match(@strip({0}), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(@strip({0}) AS DECIMAL(18,2)) END)",
    "pdate": "(CASE WHEN regexp_full_match(@strip({0}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime(@strip({0}), '%Y-%m-%d') AS DATE) END)",
    "date": "COALESCE(@pdate({0}), (CASE WHEN regexp_full_match(@strip({0}), '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
    "THEN CAST(try_strptime(@strip({0}), '%d-%b-%Y') AS DATE) END))",
    "ts": "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END)",
}


def _argument(text: str, start: int) -> int:
    """Index just past the parenthesis closing the one opened before ``start``."""
    depth, i, quoted = 1, start, False
    while i < len(text):
        ch = text[i]
        if ch == "'":
            quoted = not quoted
        elif not quoted and ch == "(":
            depth += 1
        elif not quoted and ch == ")":
            depth -= 1
            if depth == 0:
                return i + 1
        i += 1
    raise ValueError("unbalanced shorthand")


def expand(text: str) -> str:
    """Replace every ``@name(arg)`` shorthand, innermost arguments first."""
    while "@include(" in text:
        i = text.find("@include(")
        end = _argument(text, i + len("@include("))
        name = text[i + len("@include(") : end - 1].strip()
        text = text[:i] + "(" + load(name) + ")" + text[end:]
    while True:
        hits = [(text.find(f"@{n}("), n) for n in _SHORTHANDS]
        hits = [(i, n) for i, n in hits if i >= 0]
        if not hits:
            return text
        i, name = min(hits)
        open_at = i + len(name) + 2
        end = _argument(text, open_at)
        arg = expand(text[open_at : end - 1])
        text = text[:i] + _SHORTHANDS[name].format(arg) + text[end:]


def load(name: str) -> str:
    return expand((_HERE / f"{name}.sql").read_text())


# Streaming jobs whose final result equals a batch job's result on the same input.
STREAM_TWINS = {
    "stream_ledger_ingest": "clean_event_txns",
    "stream_account_balances": "account_balances",
    "stream_daily_cashflow": "event_daily_cashflow",
    "stream_latest_transactions": "latest_transactions",
    "stream_post_transactions": "post_transactions",
}


def oracle_queries() -> dict[str, str]:
    """Every stated job result, by job name."""
    out = {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql"))}
    out.update({stream: out[batch] for stream, batch in STREAM_TWINS.items()})
    return out
