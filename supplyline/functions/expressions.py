"""Column expressions shared by the staging models, marts and dashboard figures.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
only, so it stays inside whole-stage code generation and needs no Python at
execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery statuses of the fulfillment mart.
ON_TIME = "on_time"
LATE = "late"
NOT_DELIVERED = "not_delivered"
DELIVERY_STATUSES = (ON_TIME, LATE, NOT_DELIVERED)

# Delay categories of the shipment-delays mart, most severe first.
DELAY_CATEGORIES = ("critical", "moderate", "minor", "none")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Text such as ``2022-01-31 08:00:00`` to a timestamp without zone.

    NULL stays NULL. Malformed text raises at execution (ANSI cast), so a bad
    export fails the job instead of silently becoming NULL.
    """
    return _col(text).cast("timestamp_ntz")


def try_parse_timestamp(text: Column | str) -> Column:
    """Like :func:`parse_timestamp`, but malformed text gives NULL."""
    return _col(text).try_cast("timestamp_ntz")


def parse_amount(value: Column | str) -> Column:
    """A payment value as a 64-bit float (``double``), never a 32-bit one."""
    return _col(value).cast("double")


def fraud_flag(value: Column | str) -> Column:
    """True exactly when the label equals 1; 0, 2 and NULL are all false."""
    return _col(value).eqNullSafe(F.lit(1))


def calendar_date(ts: Column | str) -> Column:
    """Drop the time of day."""
    return _col(ts).cast("date")


def day_difference(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def delivery_status(delivered: Column | str, estimated: Column | str) -> Column:
    """``on_time`` / ``late`` by full timestamps; ``not_delivered`` if either is NULL.

    The order status plays no part: a cancelled order with a delivery time is
    still classified by its times.
    """
    d, e = _col(delivered), _col(estimated)
    return F.when(d <= e, F.lit(ON_TIME)).when(d > e, F.lit(LATE)).otherwise(F.lit(NOT_DELIVERED))


def days_late(delivered: Column | str, estimated: Column | str) -> Column:
    """Calendar days past the promise when late, else 0; never NULL or negative.

    Lateness is decided on timestamps but counted on dates, so a delivery one
    second after a midnight promise is late by 0 days.
    """
    d, e = _col(delivered), _col(estimated)
    return F.when(d > e, day_difference(calendar_date(d), calendar_date(e))).otherwise(F.lit(0)).cast("int")


def delay_category(days: Column | str, critical: int = 7, moderate: int = 3, minor: int = 1) -> Column:
    """``critical`` / ``moderate`` / ``minor`` by thresholds, else ``none``."""
    d = _col(days)
    return (
        F.when(d >= critical, F.lit("critical"))
        .when(d >= moderate, F.lit("moderate"))
        .when(d >= minor, F.lit("minor"))
        .otherwise(F.lit("none"))
    )


def round_decimal(x: Column | str, scale: int = 2) -> Column:
    """Decimal rounding with halves away from zero (``ROUND`` on a decimal)."""
    return F.round(_col(x), scale)


def round_percent(x: Column | str) -> Column:
    """Round a binary float to one decimal by its exact binary value.

    This matches Python's ``round(x, 1)``: 1/16*100 = 6.25 is an exact tie and
    goes to the even 6.2, and 3/2000*100 is stored just below 0.15 and gives
    0.1. ``round`` and ``bround`` on doubles miss such cases; ``format_number``
    (Java's ``DecimalFormat``) works on the exact binary value with half-even
    ties, as Python does. Its grouping commas are removed before the cast.
    """
    return F.regexp_replace(F.format_number(_col(x).cast("double"), 1), ",", "").cast("double")


def week_ending(ts: Column | str) -> Column:
    """The Sunday on or after the calendar date; a Sunday maps to itself."""
    return F.next_day(F.date_sub(calendar_date(ts), 1), "Sun")


def month_label(ts: Column | str) -> Column:
    """The month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def exact_rate_pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` in exact decimal arithmetic, rounded half away from zero.

    Doubles would turn 23/160 = 14.375 into 14.37; decimals give 14.38.
    ``whole`` is a positive row count wherever this is used.
    """
    p = _col(part).cast("decimal(20,0)")
    w = _col(whole).cast("decimal(20,0)")
    return F.round(p * F.lit(100) / w, scale).cast("decimal(5,2)")


def exact_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """Exact mean of decimal sums, rounded half away from zero; NULL for no values."""
    t, n = _col(total), _col(count)
    return F.when(n > 0, F.round(t / n.cast("decimal(20,0)"), scale)).cast("decimal(18,2)")


def amount_as_decimal(x: Column | str) -> Column:
    """An amount in exact millionths, so sums do not depend on partitioning."""
    return _col(x).cast("decimal(18,6)")
