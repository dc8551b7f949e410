"""Identifiers, keys, flags and code lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrastat.functions.numbers import strip_text

# Operating status of solar and storage units, label to registry code. The
# storage export spells two labels with "ue" instead of "ü"; both are accepted.
UNIT_STATUS = {
    "In Betrieb": "35",
    "Vorübergehend stillgelegt": "37",
    "Voruebergehend stillgelegt": "37",
    "Endgültig stillgelegt": "38",
    "Endgueltig stillgelegt": "38",
    "In Planung": "31",
}

# Solar plant type, label to registry code.
SOLAR_TYPE = {
    "Gebäudesolaranlage": "853",
    "Freiflächensolaranlage": "852",
    "Sonstige Solaranlage": "2484",
    "Steckerfertige Solaranlage (sog. Balkonkraftwerk)": "2961",
    "Großparkplatz": "3058",
    "Gewässer": "3002",
}

# Wind turbine status, label to code; any other label is 0.
WIND_STATUS = {
    "In Betrieb": 35,
    "In Realisierung": 31,
    "Stillgelegt": 50,
    "Genehmigt": 23,
    "Geplant": 20,
}

# Flag spellings that mean true; null stays null and all else is false.
TRUE_FLAGS = ("1", "1.0", "true", "True", "ja", "Ja")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_labels(c, mapping: Mapping, on_miss: str = "keep", default=None) -> Column:
    """Label to code through a literal map.

    ``on_miss``: ``keep`` passes unknown labels through, ``default`` returns
    ``default``, ``null`` returns null. A null label is always null, except
    with ``default``.
    """
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lookup, c)
    if on_miss == "keep":
        return F.coalesce(hit, c)
    if on_miss == "default":
        return F.coalesce(hit, F.lit(default))
    return hit


def clean_flag(c) -> Column:
    """Registry yes/no text to boolean; null stays null."""
    c = _col(c).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c.isin(*TRUE_FLAGS))


def clean_id(c) -> Column:
    """Trimmed identifier; empty text becomes null."""
    t = strip_text(c)
    return F.when(t != "", t)


def is_eight_digit_key(c) -> Column:
    """True for a municipality key of exactly eight digits."""
    return _col(c).rlike(r"^[0-9]{8}$")


def zero_pad(c, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer text is kept whole, never cut."""
    t = strip_text(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)
