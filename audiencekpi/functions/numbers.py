"""Reading metric values as numbers and rounding KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal: optional minus, digits, then optionally a point and digits,
# with surrounding white space allowed.
PLAIN_NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"


def is_plain_number(text: Column) -> Column:
    """True when the text is a plain decimal such as ``-12.5`` or `` 1200 ``; null for null."""
    return text.rlike(PLAIN_NUMBER)


def as_number(value: Column, data_type: T.DataType | None = None) -> Column:
    """Read a value as a double.

    Text is read only when it is a plain decimal; anything else (``''``, ``'n/a'``,
    ``'12,50'``, ``'$25.00'``, ``'1e5'``, ``'NaN'``) becomes null. Numbers and booleans are
    cast. Pass ``data_type`` when known so no analysis is needed.
    """
    if isinstance(data_type, T.StringType):
        return F.when(is_plain_number(value), F.trim(value, F.lit(" \t\n\r\f")).try_cast("double"))
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        return F.lit(None).cast("double")
    return value.try_cast("double")


# Exact type that metric values are summed in: plain decimals with up to 10 fraction digits
# are exact, so totals and averages round on the true value, not on a binary fraction.
EXACT = "decimal(38,10)"
#: Values up to here are summed as EXACT; ten trillion of them cannot overflow it.
EXACT_LIMIT = 1e15


def number_parts(value: Column, data_type: T.DataType | None = None) -> tuple[Column, Column]:
    """Like ``as_number``, in two parts of which one at most is set: an exact decimal, or a double where
    the value is too large or has too many digits for ``EXACT``. Sums of both parts lose nothing."""
    plain = as_number(value, data_type)
    if isinstance(data_type, T.StringType):
        exact = F.when(is_plain_number(value), F.trim(value, F.lit(" \t\n\r\f")).try_cast(EXACT))
    elif isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.BinaryType)):
        exact = F.lit(None).cast(EXACT)
    else:
        exact = value.try_cast(EXACT)
    fits = (F.abs(plain) <= EXACT_LIMIT) & exact.cast("double").eqNullSafe(plain)
    return F.when(fits, exact), F.when(~fits, plain)


def joined_parts(exact: Column, rest: Column) -> Column:
    """The double that the two parts (or the sums of them) make together; null if both are."""
    return F.when(rest.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + rest)


def rounded_total(exact: Column, rest: Column) -> Column:
    """The sum of both parts' sums, rounded as a KPI: on the exact decimal where there is nothing else."""
    return F.when(rest.isNull(), round_kpi(exact)).otherwise(round_kpi(joined_parts(exact, rest)))


def round_kpi(value: Column, scale: int = 2) -> Column:
    """Round half away from zero, as the dashboard shows KPIs, and return a double.

    Pass exact (decimal) values: a tie such as 67.665 then rounds up, which a binary
    double close to it (67.66499...) would not.
    """
    return F.round(value, scale).cast("double")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of whole numbers as an exact decimal, for percentages."""
    return numerator.cast("decimal(30,0)") / denominator.cast("decimal(20,0)")
