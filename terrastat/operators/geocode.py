"""Geocoding places by category: stops, street crossings and addresses.

- Stops match the gazetteer of stop names (normalised name, equi-join).
- Crossings ``A # B`` are found in a street graph: the street segments whose
  name contains ``A`` and those containing ``B`` share an end node, the first
  in node file order. Containment is a substring test, which no hash join can
  answer directly; names are indexed by their character n-grams so the test
  runs only on pairs that share the query's leading n-gram.
- House numbers and squares go through a cache of earlier look-ups; only
  addresses missing from the cache are resolved against a gazetteer, and
  misses are cached too, so they are not looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.numbers import strip_text

# Suffix that turns a place into a full postal address for the gazetteer.
CITY_SUFFIX = ", Wien, Österreich"
# Longest n-gram used to index street names.
NGRAM = 3


def name_key(c) -> Column:
    """Lower-cased, trimmed name."""
    return F.lower(strip_text(F.col(c) if isinstance(c, str) else c))


def geocode_stops(places: DataFrame, stops: DataFrame, address: str = "address") -> DataFrame:
    """``(address, lat, lon)`` for each distinct place found in the stop gazetteer.

    ``stops`` is ``(stop_key, lat, lon)`` with one row per key.
    """
    distinct = places.select(address).distinct().withColumn("stop_key", name_key(address))
    return distinct.join(stops, "stop_key").select(address, "lat", "lon")


def _ngrams(text: Column, n: int) -> Column:
    """All substrings of length ``n`` (none if the text is shorter)."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(0))),
                       lambda i: F.substring(text, i, n))


def _tagged(n: int):
    """Element function pairing an n-gram with its length (one argument, not an index)."""
    def tag(gram):
        return F.struct(F.lit(n).alias("_len"), gram.alias("_gram"))
    return tag


def geocode_crossings(places: DataFrame, edges: DataFrame, nodes: DataFrame,
                      address: str = "address") -> DataFrame:
    """``(address, lat, lon)`` for crossings ``A # B`` located in the street graph.

    ``edges``: ``(name, node_from, node_to)``, street segments. ``nodes``:
    ``(node_id, node_row, lat, lon)``, ``node_row`` being file order. A place
    needs exactly two names around ``#``; a street matches a name it
    contains, ignoring case.
    """
    parts = F.transform(F.split(F.col(address), "#"), lambda s: F.lower(strip_text(s)))
    crossings = (places.where(F.col(address).contains("#")).select(address).distinct()
                 .select(address, parts.alias("_parts"))
                 .where((F.size("_parts") == 2) & ~F.array_contains("_parts", ""))
                 .select(address, F.col("_parts")[0].alias("_tok"), F.col("_parts")[1].alias("_with")))
    tokens = crossings.select(F.explode(F.array("_tok", "_with")).alias("_tok")).distinct() \
        .withColumn("_len", F.least(F.length("_tok"), F.lit(NGRAM))) \
        .withColumn("_gram", F.substring("_tok", 1, NGRAM))
    streets = edges.select(F.lower(F.coalesce("name", F.lit(""))).alias("_name"),
                           "node_from", "node_to")
    names = streets.select("_name").distinct()
    index = names.select("_name", F.explode(F.flatten(F.array(
        *[F.transform(_ngrams(F.col("_name"), n), _tagged(n))
          for n in range(1, NGRAM + 1)]))).alias("_g")).select("_name", "_g._len", "_g._gram") \
        .distinct()
    matches = (tokens.join(index, ["_len", "_gram"])
               .where(F.col("_name").contains(F.col("_tok")))
               .select("_tok", "_name"))
    # The first node that two names share, once for all places. A pair is kept once, in the order of its names.
    crowded = streets.select("_name", F.explode(F.array("node_from", "node_to")).alias("_node")) \
        .where(F.col("_node").isNotNull()).groupBy("_node").agg(F.collect_set("_name").alias("_names"))
    met = (crowded.join(nodes.select(F.col("node_id").alias("_node"), "node_row"), "_node")
           .select("node_row", "_names", F.explode("_names").alias("_name"))
           .select("node_row", "_name", F.explode(F.filter("_names", lambda n: n >= F.col("_name"))).alias("_other"))
           .groupBy("_name", "_other").agg(F.min("node_row").alias("node_row")))
    others = matches.select(F.col("_tok").alias("_with"), F.col("_name").alias("_other"))
    meant = crossings.join(matches, "_tok").join(others, "_with").select(
        address, F.least("_name", "_other").alias("_name"), F.greatest("_name", "_other").alias("_other"))
    first = meant.join(met, ["_name", "_other"]).groupBy(address).agg(F.min("node_row").alias("node_row"))
    positions = nodes.groupBy("node_row").agg(F.min(F.struct("lat", "lon")).alias("_p"))
    return first.join(positions, "node_row", "left").select(address, "_p.lat", "_p.lon")


def geocode_cached(places: DataFrame, cache: DataFrame, gazetteer: DataFrame,
                   address: str = "address") -> tuple[DataFrame, DataFrame]:
    """Look addresses up through a cache; returns ``(located, new_cache)``.

    ``cache`` and ``gazetteer`` are ``(full_address, lat, lon)``; a cache row
    with null coordinates is a remembered miss. Only addresses missing from the
    cache are resolved against the gazetteer; misses enter the cache with null
    coordinates. ``located`` is ``(address, full_address, lat, lon)`` for every
    distinct place, ``full_address`` null unless it was found.
    """
    # Of an address known twice, one position counts.
    gazetteer = gazetteer.where("lat is not null and lon is not null").groupBy("full_address") \
        .agg(F.min(F.struct("lat", "lon")).alias("_p")).select("full_address", "_p.lat", "_p.lon")
    cache = cache.groupBy("full_address").agg(
        F.min_by(F.struct("lat", "lon"), F.struct(F.col("lat").isNull(), "lat", "lon")).alias("_p")) \
        .select("full_address", "_p.lat", "_p.lon")
    wanted = places.select(address).where(F.col(address).isNotNull()).distinct() \
        .withColumn("full_address", F.concat(F.col(address), F.lit(CITY_SUFFIX)))
    uncached = wanted.select("full_address").distinct().join(cache.select("full_address"),
                                                             "full_address", "left_anti")
    resolved = uncached.join(gazetteer.select("full_address", "lat", "lon"), "full_address", "left")
    new_cache = cache.select("full_address", "lat", "lon").unionByName(resolved)
    located = wanted.join(new_cache, "full_address", "left").select(
        address, F.when(F.col("lat").isNotNull(), F.col("full_address")).alias("full_address"),
        "lat", "lon")
    return located, new_cache
