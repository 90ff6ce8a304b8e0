"""Dashboard filters and projections over the fulfillment mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DELIVERY_STATUSES

PREVIEW_COLUMNS = ["order_id", "order_date", "delivery_status", "days_late", "payment_amount", "payment_type"]


def as_date(value) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, start=None, end=None, column: str = "order_date") -> DataFrame:
    """Rows whose calendar date of ``column`` lies in [start, end], both ends included.

    Skipped unless both ends are given. Written as a half-open range on the
    bare timestamp column so that a published mart can skip Parquet row groups.
    """
    if start is None or end is None:
        return df
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
    c = F.col(column)
    return df.filter((c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz")))


def filter_statuses(df: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Rows whose delivery status was chosen; an empty choice means all three."""
    chosen = list(statuses) if statuses else list(DELIVERY_STATUSES)
    return df.filter(F.col("delivery_status").isin(*chosen))


def filter_orders(df: DataFrame, start=None, end=None, statuses: Sequence[str] | None = None) -> DataFrame:
    """The dashboard filter: date range and delivery statuses together."""
    return filter_statuses(filter_date_range(df, start, end), statuses)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project the requested columns in order, skipping names the table lacks."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows in a fixed order of all columns, so reruns agree.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    small merge, never a full sort of the input.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(n)


def order_preview(filtered: DataFrame, n: int = 500) -> DataFrame:
    """Up to ``n`` filtered fulfillment rows with the six preview columns."""
    return limit_rows(select_available(filtered, PREVIEW_COLUMNS), n)


def empty_selection(filtered: DataFrame) -> DataFrame:
    """One row: ``is_empty`` is true when the filter leaves no row.

    Only one row is ever read from ``filtered`` (the limit stops the scan).
    """
    return filtered.select(F.lit(1).alias("one")).limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def is_empty(filtered: DataFrame) -> bool:
    """Driver-side answer for callers that branch on an empty selection."""
    return filtered.isEmpty()
