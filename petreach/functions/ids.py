"""Customer id reconciliation.

The shop stores ids as integers; the warehouse exports them as doubles.  Both
become the same decimal text so they join: ``6000000012345.0`` gives
``'6000000012345'``, ``1.5`` gives ``'1.5'`` and NaN or NULL give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional minus signs, digits and a bare ".0" fraction, as text ids arrive from spreadsheets.
_WHOLE_TEXT = r"^(-*[0-9]+)[.]0$"


def plain_decimal(c: Column) -> Column:
    """Shortest decimal text of a double with no exponent: ``1.2345678E7`` gives ``'12345678'``.

    Spark prints large and tiny doubles in scientific form; the mantissa
    digits are shifted by the exponent with string functions, so the result is
    exact at any magnitude.  Whole values carry no fraction.
    """
    s = c.cast("string")
    body = F.regexp_replace(s, "^-", "")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    parts = F.split(F.regexp_extract(body, r"^([0-9.]+)E", 1), r"[.]")
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.concat(parts[0], F.regexp_replace(F.coalesce(parts[1], F.lit("")), "0+$", ""))
    point = exp + F.lit(1)
    large = F.when(F.length(digits) <= point, F.rpad(digits, point, "0")).otherwise(
        F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    scientific = F.when(exp >= 0, large).otherwise(small)
    plain = F.regexp_replace(body, r"[.]0$", "")
    return F.concat(sign, F.when(body.contains("E"), scientific).otherwise(plain))


def double_id_text(c: Column) -> Column:
    """Decimal text of a double id, without fraction or exponent when it is whole; NaN, infinities and NULL give NULL."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    # Fast path for ordinary ids: whole values that fit a long print through the long.
    long_whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
    return F.when(finite & long_whole, c.cast("long").cast("string")).when(finite, plain_decimal(c))


def string_id_text(c: Column) -> Column:
    """Text ids are stripped; a trailing ``.0`` after digits is dropped, leading zeros stay."""
    from petreach.functions.text import strip

    s = strip(c)
    return F.nullif(F.regexp_replace(s, _WHOLE_TEXT, "$1"), F.lit(""))


def customer_id_text(c, data_type: T.DataType | None = None) -> Column:
    """Comparable text form of a customer id column of any type.

    Pass ``data_type`` (or a ``(df, name)`` tuple via ``id_text_of``) so the
    right rule applies: integers cast directly, doubles go through decimal,
    text is stripped.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_id_text(col)
    if isinstance(data_type, T.StringType):
        return string_id_text(col)
    return col.cast("string")


def id_text_of(df: DataFrame, name: str = "customer_id") -> Column:
    """``customer_id_text`` of ``df[name]``, picking the rule from the column's type."""
    return customer_id_text(df[name], df.schema[name].dataType)
