"""Exact arithmetic and time expressions used across the reports.

Rounding is to a fixed number of places with halves away from zero and is
computed from exact integers, so no intermediate rounding (the scale cap of
decimal division, floating point) can move a result across a half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label for items whose category has no English name.
UNKNOWN_CATEGORY = "(unknown)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str,
                  numerator_scale: int = 0, places: int = 2,
                  out_type: str = "decimal(28,2)") -> Column:
    """round(numerator / denominator, places) with halves away from zero.

    ``numerator`` is an exact number with at most ``numerator_scale``
    decimal places; ``denominator`` is a positive whole number.  The
    result is NULL when the numerator is NULL or the denominator is NULL
    or 0.
    """
    shift = Decimal(10) ** numerator_scale
    whole = (_col(numerator) * F.lit(shift)).cast("decimal(38,0)")
    base = (_col(denominator).cast("decimal(38,0)") * F.lit(shift)).cast("decimal(38,0)")
    top = (F.abs(whole) * F.lit(Decimal(2) * Decimal(10) ** places) + base).cast("decimal(38,0)")
    bottom = (base * F.lit(Decimal(2))).cast("decimal(38,0)")
    units = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(whole < 0, -units).otherwise(units)
    value = signed * F.lit(Decimal(1).scaleb(-places))
    return F.when(base > 0, value).cast(out_type)


def exact_mean(values: Column | str, numerator_scale: int, divisor: int = 1,
               out_type: str = "decimal(28,2)") -> Column:
    """Aggregate: mean of the non-NULL values divided by ``divisor``, two places.

    Sums exactly, divides once, rounds once; NULL when there is no value.
    """
    v = _col(values)
    return rounded_ratio(F.sum(v), F.count(v) * F.lit(divisor), numerator_scale,
                         out_type=out_type)


def round2(c: Column | str, out_type: str = "decimal(28,2)") -> Column:
    """Round an exact number to two places, halves away from zero."""
    return F.round(_col(c), 2).cast(out_type)


def month_start(ts: Column | str) -> Column:
    """Midnight of the first day of the month, as a timestamp without zone."""
    return F.trunc(_col(ts).cast("date"), "month").cast("timestamp_ntz")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Wall-clock seconds from ``earlier`` to ``later`` (decimal, 6 places).

    Both are timestamps without zone, so no daylight-saving shift applies;
    negative spans are kept.
    """
    return (_col(later) - _col(earlier)).cast("decimal(24,6)")


def category_labels(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """``product_id, category``: each product's English category label.

    The label is the lookup's English name for the product's category
    (exact key match), or ``(unknown)`` when the product has no category,
    the category has no lookup row, or the English name is NULL.
    """
    names = lookup.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id",
                    F.coalesce(F.col("product_category_name_english"),
                               F.lit(UNKNOWN_CATEGORY)).alias("category")))


def key_text(cols: list[str]) -> Column:
    """Key columns as text joined by '|', NULL parts as empty strings."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(ts: Column | str) -> Column:
    """A zone-free wall-clock time as the instant with the same UTC reading.

    Event-time operators (watermarks, windows) need instants; mapping by
    arithmetic rather than a cast keeps the result independent of the
    session time zone and of daylight saving.
    """
    micros = (seconds_between(_col(ts), _epoch_ntz()) * F.lit(1000000)).cast("bigint")
    return F.timestamp_micros(micros)


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    us = F.unix_micros(_col(ts))
    day_us = F.lit(86400000000)
    days = F.floor(us / day_us)
    rest = (us - days * day_us).cast("decimal(20,0)") / F.lit(1000000)
    return _epoch_ntz() + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
