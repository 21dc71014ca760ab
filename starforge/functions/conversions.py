"""Text-to-type conversions with the database's rules, as Spark column expressions.

Each ``parse_*`` returns the converted value or NULL; the matching ``*_is_valid`` tells a
conversion failure (bad text) apart from a legitimate NULL (NULL or blank input). Nothing
here raises, so a bad value can be quarantined instead of failing a whole load.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A date is a four-digit year, a one- or two-digit month and day, optionally followed by a
# space and any time text. Month is never read as minutes.
DATE_TEXT_PATTERN = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( .*)?$"

# A price is an optional sign, digits, an optional point and digits, with at least one digit.
PRICE_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# An integer is an optional sign and digits.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+$"

# Boolean spellings the database accepts (after trimming, case ignored): every prefix of
# 'true', 'yes', 'false' and 'no', plus 'on', 'off', '1' and '0'. 'o' alone is ambiguous.
TRUE_SPELLINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_SPELLINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """``nullif(c, '')``: only the empty string becomes NULL; white space stays."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def lower_text(c: Column | str) -> Column:
    return F.lower(_col(c))


def parse_date(c: Column | str) -> Column:
    """Date text to a date; blank, NULL and invalid text give NULL.

    The pattern guard fixes the shape; the date part (before the first space) is then
    parsed strictly, so 2017-02-30 fails instead of rolling over.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring_index(t, " ", 1), "yyyy-M-d"))


def date_is_valid(c: Column | str) -> Column:
    """False only for non-blank text that names no real date."""
    return is_blank(c) | parse_date(c).isNotNull()


def format_date(c: Column | str) -> Column:
    """Date to canonical ``yyyy-mm-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def parse_flag(c: Column | str) -> Column:
    """Flag text to a boolean by the database's spellings; blank, NULL and bad text give NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(*TRUE_SPELLINGS), F.lit(True)).when(t.isin(*FALSE_SPELLINGS), F.lit(False))


def flag_is_valid(c: Column | str) -> Column:
    return is_blank(c) | parse_flag(c).isNotNull()


def parse_price(c: Column | str) -> Column:
    """Decimal text to the nearest double; decimal commas, suffixes and exponents give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PRICE_TEXT_PATTERN), t.try_cast(T.DoubleType()))


def price_is_valid(c: Column | str) -> Column:
    return is_blank(c) | parse_price(c).isNotNull()


def parse_int(c: Column | str) -> Column:
    """Integer text within the 32-bit range to an int; anything else gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast(T.IntegerType()))


def int_is_valid(c: Column | str) -> Column:
    """NULL stays NULL and is valid; blank text is a failure, unlike for dates and prices."""
    c = _col(c)
    return c.isNull() | parse_int(c).isNotNull()


def canonical_numeric(c: Column | str) -> Column:
    """Print decimal text as an arbitrary-precision decimal does.

    The '+' sign and leading integer zeros are dropped, trailing fraction zeros are kept:
    '012.50' gives '12.50', '+3' gives '3', '.5' gives '0.5'. Text that is not a plain
    decimal gives NULL.
    """
    t = F.trim(_col(c))
    sign = F.when(F.substring(t, 1, 1) == F.lit("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), r"^0+", "")
    whole = F.when(whole == F.lit(""), F.lit("0")).otherwise(whole)
    fraction = F.regexp_extract(t, r"\.([0-9]*)$", 1)
    point = F.when(fraction != F.lit(""), F.concat(F.lit("."), fraction)).otherwise(F.lit(""))
    return F.when(t.rlike(PRICE_TEXT_PATTERN), F.concat(sign, whole, point))


def _shortest_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal digits of each double, never in exponent form."""
    out = [
        None if v is None or np.isnan(v) else np.format_float_positional(v, unique=True, trim="-")
        for v in values.to_numpy(dtype=object)
    ]
    return pd.Series(out, dtype=object)


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_shortest_text_udf = F.pandas_udf(_shortest_text, T.StringType())


def double_text(c: Column | str) -> Column:
    """Print a double the way the database prints float8: 100, 12.5, 10000000, 0.0001.

    The JVM's own double-to-text is not always the shortest round-trip form on every
    runtime, so this one step runs as an Arrow-batched pandas UDF.
    """
    return _shortest_text_udf(_col(c))
