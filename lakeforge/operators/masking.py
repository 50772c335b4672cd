"""Restricted views of a dataset: redaction, partial masks and row filters by audience.

These produce restricted datasets for an audience whose group membership is passed in;
they are not access control.  Row filters always test the real values, and masks are
applied afterwards, so filtering and counting never see masked text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.text import mask_keep_tail

REDACTED = "REDACTED"


def redact(df: DataFrame, columns: Sequence[str], restricted: bool) -> DataFrame:
    """Replace ``columns`` by the literal REDACTED for a restricted audience (NULLs too)."""
    if not restricted:
        return df
    return df.withColumns({c: F.lit(REDACTED) for c in columns})


def mask_columns(df: DataFrame, columns: Sequence[str], restricted: bool, keep: int = 2) -> DataFrame:
    """Keep only the last ``keep`` characters of ``columns`` for a restricted audience."""
    if not restricted:
        return df
    return df.withColumns({c: mask_keep_tail(F.col(c), keep) for c in columns})


def filter_rows(df: DataFrame, allowed: Column, restricted: bool) -> DataFrame:
    """A restricted audience sees only rows where ``allowed`` is TRUE (NULL hides the row)."""
    if not restricted:
        return df
    return df.filter(F.coalesce(allowed, F.lit(False)))


def viewer_rows(df: DataFrame, owner: Column, viewer: Column | None = None) -> DataFrame:
    """Rows whose ``owner`` matches the viewer, compared trimmed and lower-cased.

    By default the viewer is the session's user, so one view returns different rows to
    different users.
    """
    who = F.expr("current_user()") if viewer is None else viewer
    return df.filter(F.lower(F.trim(owner)) == F.lower(F.trim(who)))
