"""Lenient number parsing for scraped text.

Scraped prices, counts and ratings are free text.  A value that does not have the
expected shape becomes NULL instead of failing the job, whatever the session's ANSI
setting: every cast is guarded by a pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional fraction of one or more digits.
INTEGER_WITH_FRACTION = r"^[+-]?([0-9]+)(\.[0-9]+)?$"
# A decimal number: optional sign, digits with an optional point, or a point and digits.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """INT of text shaped like ``[+-]digits[.digits]``, dropping the fraction; else NULL.

    ``99.5`` gives 99, ``1,234`` and ``12.3K`` give NULL, out-of-range values give NULL.
    """
    t = F.trim(_col(c))
    sign = F.when(F.startswith(t, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, F.regexp_extract(t, INTEGER_WITH_FRACTION, 1))
    return F.when(t.rlike(INTEGER_WITH_FRACTION), whole.try_cast("int"))


def lenient_float(c) -> Column:
    """FLOAT of text that is a plain decimal number after trimming spaces; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL), t.try_cast("float"))


def cost_for_one(cost) -> Column:
    """Cost for one: the first space-separated token less its first character, as INT.

    ``₹200 for one`` gives 200, ``₹99.5 for one`` 99, ``250 for one`` 50 (the first
    character is dropped whatever it is) and ``₹1,200 for one`` NULL.
    """
    token = F.substring_index(_col(cost), " ", 1)
    return lenient_int(token.substr(F.lit(2), F.length(token)))


def orders_placed(text) -> Column:
    """Orders placed: each run of non-digits becomes a space; one digit group gives an INT."""
    t = F.trim(F.regexp_replace(_col(text), r"[^0-9]+", " "))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def stars(text) -> Column:
    """Star rating: everything but digits and dots becomes a space; a decimal gives a FLOAT.

    ``4.1 stars`` gives 4.1; ``4.1/5`` keeps two groups and gives NULL, as does ``New``.
    """
    return lenient_float(F.regexp_replace(_col(text), r"[^0-9.]", " "))


def item_cost(text, currency: str = "₹") -> Column:
    """Dish price: every currency sign removed, then a FLOAT if a plain decimal; else NULL."""
    return lenient_float(F.replace(_col(text), F.lit(currency), F.lit("")))
