"""Login audit: label attempts against the user table.

Attempts carry password digests, never passwords, and the output carries
neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sewaflow.operators.ledger import first_rows


def login_audit(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Accept an attempt when an active user has exactly its username and digest.

    The matched user is the first such row by sheet order; ``is_admin`` is its
    role being exactly ``admin``.
    """
    active = users.where(F.col("status") == "active").select(
        "username", "password_hash", "role", F.col("sheet_row").alias("matched_row")
    )
    first = first_rows(active, ["username", "password_hash"], order="matched_row")
    j = attempts.join(first, ["username", "password_hash"], "left")
    return j.select(
        "request_id",
        "requested_at",
        "username",
        F.col("matched_row").isNotNull().alias("accepted"),
        F.coalesce(F.col("role") == "admin", F.lit(False)).alias("is_admin"),
        "matched_row",
    )
