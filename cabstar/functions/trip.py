"""Trip measures, calendar parts and exact rounding as Spark column expressions.

All of them are built-in expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.schemas import CHARGES

# Measures are summed and averaged exactly over values rounded to 6
# decimals; 20 digits leave room for absurd distances and large sums.
EXACT_TYPE = T.DecimalType(20, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration(pickup: str | Column = "tpep_pickup_datetime",
                  dropoff: str | Column = "tpep_dropoff_datetime") -> Column:
    """Drop-off minus pickup in fractional minutes, as wall-clock time.

    ``timestampdiff`` on TIMESTAMP_NTZ counts plain microseconds, so a
    trip that crosses a daylight-saving change is not corrected.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(pickup), _col(dropoff))
    return micros.cast("double") / F.lit(60_000_000.0)


def charge_total(charges: list[str] | None = None) -> Column:
    """The eight charges added as doubles left to right; NULL if any is NULL."""
    cols = [F.col(c) for c in (charges or CHARGES)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def pickup_day_number(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def pickup_day_name(ts: str | Column = "tpep_pickup_datetime") -> Column:
    """English day name, blank-padded to nine characters ('Monday   ')."""
    return F.rpad(F.date_format(_col(ts), "EEEE"), 9, " ")


def calendar_columns(ts: str | Column = "tpep_pickup_datetime") -> dict[str, Column]:
    """Pickup hour, weekday number and name, and month of a wall-clock time."""
    t = _col(ts)
    return {
        "pickup_hour": F.hour(t).cast("int"),
        "pickup_day_number": pickup_day_number(t),
        "pickup_day_name": pickup_day_name(t),
        "pickup_month": F.month(t).cast("int"),
    }


def file_month(file_name: str | Column = "source_file") -> Column:
    """The 'YYYY-MM' embedded in a landed file name such as trips_2024-03.parquet."""
    return F.regexp_extract(_col(file_name), r"(\d{4}-\d{2})", 1)


def to_money(c: str | Column) -> Column:
    """A measure rounded to 6 decimals, the exact base of sums and means."""
    return _col(c).cast(EXACT_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of the 6-decimal values, rounded half away from zero to 2 places."""
    return F.round(F.sum(to_money(c)), 2).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Exact mean over non-NULL 6-decimal values, rounded half away from zero.

    The sum is exact and the division keeps 14 decimals before the final
    rounding to 2, so the result does not depend on partitioning.
    NULL when every value is NULL.
    """
    col = to_money(c)
    total = F.sum(col)
    n = F.count(col).cast(T.DecimalType(20, 0))
    return F.round(total / F.when(n > 0, n), 2).cast("double")


def mean_of_parts(sums: str | Column, counts: str | Column) -> Column:
    """Exact mean from partial exact sums and counts, rounded like :func:`exact_mean`.

    Summed parts are brought back to the type of a direct exact sum so the
    division keeps the same 14 decimals.
    """
    total = F.sum(_col(sums)).cast(T.DecimalType(30, 6))
    n = F.sum(_col(counts)).cast(T.DecimalType(20, 0))
    return F.round(total / F.when(n > 0, n), 2).cast("double")
