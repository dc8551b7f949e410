"""Numeric parsing and rounding.

Registry exports carry numbers as text with a decimal point or a decimal
comma. Anything else (thousands separators, units, ``n.a.``) becomes null
rather than failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number once a single decimal comma has become a point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Exact arithmetic type for sums that are rounded afterwards.
EXACT = "decimal(30,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Trim all white space, including tabs and line breaks, from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c) -> Column:
    """Text with a decimal point or one decimal comma to double, else null."""
    text = F.regexp_replace(strip_text(_col(c).cast("string")), ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def clean_double(c) -> Column:
    """A double column with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def null_sentinels(c, sentinels=(-999.0,)) -> Column:
    """Null for NaN and for the given sentinel values (e.g. ``-999``)."""
    c = _col(c)
    return F.when(~(F.isnan(c) | c.isin(*sentinels)), c)


def exact(c) -> Column:
    """Cast to a fixed-point type so sums do not depend on the order of addition."""
    return _col(c).cast(EXACT)


def round_half_even(c, scale: int) -> Column:
    """Half-even rounding, computed on the decimal value, returned as double."""
    return F.bround(_col(c), scale).cast("double")


def quarter_hour_twh(mw) -> Column:
    """Energy of one quarter-hour reading in TWh, exact: MW * 0.25 h / 1e6."""
    return exact(F.coalesce(_col(mw), F.lit(0.0))) * F.lit(Decimal("0.00000025"))


def share_percent(numerator, denominator, scale: int = 4) -> Column:
    """``100 * numerator / denominator`` rounded half-even; 0.0 unless the denominator is positive."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den > 0, F.bround(F.lit(100.0) * num / den, scale)).otherwise(F.lit(0.0))
