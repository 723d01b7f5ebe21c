"""Column expressions shared by every operator."""

from sewaflow.functions.parse import (
    MONEY,
    money,
    plain_number,
    plain_date,
    sheet_date,
    sheet_ts,
    strip,
    split_list,
)

__all__ = [
    "MONEY",
    "money",
    "plain_number",
    "plain_date",
    "sheet_date",
    "sheet_ts",
    "strip",
    "split_list",
]
