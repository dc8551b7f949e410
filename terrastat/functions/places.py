"""Places named in German transit disruption texts.

"Wegen eines Falschparkers am Bachfeldweg ist die Linie 2 unterbrochen." names a street. German
writes names with capitals, so a place is the run of capitalised words and house numbers after a
preposition: the next verb, full stop or direction ends it, whatever its wording. Everything here is
a column expression, so the regular expressions run in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the names of streets and squares end in.
ROAD = r"(?i:gasse|stra(?:ß|ss)e|platz|weg|allee|gürtel|ring|kai|zeile|lände|steig|promenade)(?!\p{L})"
#: Capitalised words that follow a place without being part of it.
NOT_A_NAME = r"(?!(?:Richtung(?:en)?|Fahrtrichtung|Linien?)(?!\p{L}))"
HOUSE_NUMBER = r"\d+\p{Ll}?(?:[-/]\d+\p{Ll}?)?(?!\p{L})"
WORD = rf"(?:{NOT_A_NAME}(?:St\.|Dr\.|\p{{Lu}}(?:[\p{{L}}'’/-]|\.(?=-))*)|{HOUSE_NUMBER})"
MORE_WORDS = rf"(?: (?:# |der |des )?{WORD})*"
NAME = WORD + MORE_WORDS
ROAD_NAME = rf"(?:{WORD} )*?{NOT_A_NAME}\p{{Lu}}[\p{{L}}'’./-]*?{ROAD}{MORE_WORDS}"

AFTER_STOP_WORD = rf"(?:Haltestellenbereich|Haltestelle) ({NAME})"
AFTER_AREA_WORD = (r"(?:Bereich|Kreuzung|Falschparkers? (?:am|an|auf|bei|beim|im|in|vor))"
                   rf"(?: de[rmns])? ({NAME})")
#: Other prepositions also lead to times and causes, so a road has to follow.
AFTER_PREPOSITION = rf"(?<!\p{{L}})(?:[Aa][mn]|[Aa]uf|[Bb]eim?|[Ii][mn]|[Vv]or)(?: de[rmn])? ({ROAD_NAME})"

STOP = "haltestelle"
CROSSING = "kreuzung"
CROSSING_INFERRED = "kreuzung_2"
SQUARE = "platz"
STREET_NUMBER = "strasse_hausnummer"
STREET = "nur_strasse_ohne_nr"


def _found(text: Column, pattern: str) -> Column:
    """What the pattern's group matches, null if nothing."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _stop(name: Column) -> Column:
    """A stop without the marks of the railways that also call there."""
    return F.struct(F.regexp_replace(name, r"(?: [SU]+)+$", "").alias("address"), F.lit(STOP).alias("category"))


def _road(name: Column) -> Column:
    """A road or crossing; two roads in a row cross each other."""
    pair = rf"^(.*?{ROAD}) (?=.*{ROAD})"
    inferred = ~name.contains("#") & name.rlike(pair)
    category = (F.when(inferred, CROSSING_INFERRED)
                .when(name.contains("#"), CROSSING)
                .when(name.rlike(r"\d"), STREET_NUMBER)
                .when(name.rlike("(?i)platz$"), SQUARE)
                .otherwise(STREET))
    return F.struct(F.when(inferred, F.regexp_replace(name, pair, "$1 # ")).otherwise(name).alias("address"),
                    category.alias("category"))


def classify_place(description: Column | str, spellings: Iterable[tuple[str, str]] = ()) -> Column:
    """Struct ``(address, category)`` of the place that a disruption text names, both null if none.

    A stop counts before an area, and an area before any other road. ``spellings`` are pairs of a
    wrong and a right name, for texts that misspell roads.
    """
    text = F.regexp_replace(F.col(description) if isinstance(description, str) else description, r"\s+", " ")
    for wrong, right in spellings:
        text = F.replace(text, F.lit(wrong), F.lit(right))
    # An array of one element, so that each name is searched for once, not at every use.
    names = F.array(F.struct(_found(text, AFTER_STOP_WORD).alias("stop"),
                             F.coalesce(_found(text, AFTER_AREA_WORD), _found(text, AFTER_PREPOSITION)).alias("road")))
    return F.transform(names, lambda name: F.when(name["stop"].isNotNull(), _stop(name["stop"]))
                       .when(name["road"].isNotNull(), _road(name["road"]))
                       .otherwise(F.struct(F.lit(None).cast("string").alias("address"),
                                           F.lit(None).cast("string").alias("category"))))[0]
