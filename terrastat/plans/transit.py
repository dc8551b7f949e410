"""Transit disruption jobs: illegally parked cars blocking trams and buses.

Disruption messages are polled repeatedly. A message id may carry a phase
suffix ``-F<n>`` for follow-ups of the same incident. Each poll's keyword
messages are merged per incident, and the polls, applied in order, open,
update and resolve incidents in a stored table.

Applying polls one at a time is a loop on the driver. Here the result of the
whole sequence is derived per incident instead: the title and start come from
its first appearance, the text and end from its last, and it is resolved
exactly when it is missing from the final poll. Those are aggregations by
incident, so every incident is handled in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions.dates import local_date, local_midnight, parse_instant
from terrastat.functions.numbers import DECIMAL_TEXT, strip_text
from terrastat.functions.places import (CROSSING, CROSSING_INFERRED, SQUARE, STOP,
                                        STREET_NUMBER, classify_place)
from terrastat.operators.geocode import (geocode_cached, geocode_crossings,
                                         geocode_stops)
from terrastat.operators.ordering import global_row_number
from terrastat.operators.spatial import join_point_in_polygon
from terrastat.session import work_dir
from terrastat.sources.tables import read_table

# The keyword that marks a disruption caused by an illegally parked car.
PARKING_KEYWORD = "falschparker"
AUTO = "auto"
INCIDENT_COLUMNS = ["incident_id", "title", "description", "date_start", "date_end",
                    "date_fix", "import_status"]
# Location fields of an incident; they are taken as one block.
LOCATION_COLUMNS = ["address", "address_category", "address_full", "lat", "lon", "district"]


# --- messages and phases ---------------------------------------------------

def message_text(title="title", description="description") -> Column:
    """Title and description joined by a space, null parts empty, lower-cased."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                            F.coalesce(F.col(description), F.lit(""))))


def is_parking_message() -> Column:
    return message_text().contains(PARKING_KEYWORD)


def parking_messages(infos: DataFrame) -> DataFrame:
    """Messages about illegally parked cars (any spelling case), repeated rows included."""
    return infos.where(is_parking_message())


def incident_id(name="name") -> Column:
    """The message name without a trailing ``-F<digits>`` phase suffix."""
    return F.regexp_replace(F.col(name), r"-F[0-9]+$", "")


def phase_number(name="name") -> Column:
    """The digits of a trailing ``-F<digits>`` as an integer, else 0."""
    digits = F.regexp_extract(F.col(name), r"-F([0-9]+)$", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def parking_keyword_filter(infos: DataFrame) -> DataFrame:
    return parking_messages(infos).select("poll_id", "name").distinct()


def incident_phase_ids(infos: DataFrame) -> DataFrame:
    return infos.select("name").distinct().select(
        "name", incident_id().alias("incident_id"), phase_number().alias("phase"))


def _sorted_join(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def merge_phases(messages: DataFrame) -> DataFrame:
    """One record per poll and incident from all its phase messages in that poll.

    Title and description of the highest phase; earliest start and latest end
    as instants; distinct lines and stops sorted as text and comma-joined;
    the number of distinct phase messages.
    """
    rows = messages.select(
        "poll_id", "polled_at", "name", incident_id().alias("incident_id"),
        phase_number().alias("phase"), "title", "description",
        parse_instant("time_start").alias("ts"), parse_instant("time_end").alias("te"),
        "related_lines",
        F.transform("related_stops", lambda s: s.cast("string")).alias("stops"))
    merged = rows.groupBy("poll_id", "incident_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.max_by(F.struct("title", "description"), F.struct("phase", "name")).alias("_top"),
        F.min("ts").alias("date_start"), F.max("te").alias("date_end"),
        F.flatten(F.collect_set(F.coalesce("related_lines", F.array().cast("array<string>"))))
        .alias("_lines"),
        F.flatten(F.collect_set(F.coalesce("stops", F.array().cast("array<string>"))))
        .alias("_stops"),
        # Few names each: counting them as a set needs no shuffle of its own.
        F.size(F.collect_set("name")).alias("phases"))
    return merged.select(
        "poll_id", "polled_at", "incident_id", "_top.title", "_top.description",
        "date_start", "date_end",
        _sorted_join(F.col("_lines")).alias("lines"),
        _sorted_join(F.col("_stops")).alias("stops"),
        F.col("phases").cast("long"))


def incident_merge_phases(infos: DataFrame) -> DataFrame:
    return merge_phases(parking_messages(infos)).drop("polled_at")


# --- lifecycle -------------------------------------------------------------

def numbered_polls(merged: DataFrame) -> DataFrame:
    """``(poll_id, seq)``: polls with keyword messages, numbered by time then id."""
    polls = merged.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))
    return global_row_number(polls, ["polled_at", "poll_id"], "seq").select("poll_id", "seq")


def last_sequence(seen: DataFrame) -> Column:
    """Place of the last poll applied (null without polls), as a scalar subquery:
    Spark evaluates it once, and no row is joined to every other."""
    return seen.select(F.max("seq")).scalar()


def appearances(merged: DataFrame) -> DataFrame:
    """Merged incident records with the place of their poll in the order of polls: its time, then its id."""
    time = F.min("polled_at").over(Window.partitionBy("poll_id"))
    return merged.withColumn("seq", F.struct(time.alias("polled_at"), "poll_id"))


def apply_polls(stored: DataFrame | None, merged: DataFrame) -> DataFrame:
    """The incident table after applying the merged polls in order.

    New incidents are inserted (status ``auto``, open). Known ``auto``
    incidents take the text and end of their last appearance and are
    reopened. After each poll, open ``auto`` incidents missing from it get
    ``date_fix = date_end``. Rows with another status are never touched. A
    batch without polls changes nothing.

    If ``merged`` carries the location fields, an incident keeps the location
    it was inserted with until one with coordinates arrives; that one is then
    kept for good.
    """
    located = all(c in merged.columns for c in LOCATION_COLUMNS)
    columns = INCIDENT_COLUMNS + (LOCATION_COLUMNS if located else [])
    seen = appearances(merged)
    last_poll = last_sequence(seen)
    aggs = [F.min_by(F.struct("title", "date_start"), "seq").alias("_first"),
            F.max_by(F.struct("description", "date_end"), "seq").alias("_last"),
            F.max("seq").alias("_last_seq")]
    if located:
        loc = F.struct(*LOCATION_COLUMNS)
        aggs += [F.min_by(loc, "seq").alias("_loc_first"),
                 F.min_by(loc, F.when(F.col("lat").isNotNull(), F.col("seq"))).alias("_loc_geo")]
    per_incident = seen.groupBy("incident_id").agg(*aggs)
    still_open = F.col("_last_seq") == last_poll
    fields = [
        "incident_id", F.col("_first.title").alias("title"),
        F.col("_last.description").alias("description"),
        F.col("_first.date_start").alias("date_start"),
        F.col("_last.date_end").alias("date_end"),
        F.when(still_open, F.lit(None)).otherwise(F.col("_last.date_end"))
        .cast("timestamp").alias("date_fix"),
        F.lit(AUTO).alias("import_status")]
    if located:
        fields += [F.coalesce(F.col("_loc_geo"), F.col("_loc_first")).alias("_loc"),
                   F.col("_loc_geo").isNotNull().alias("_has_geo")]
    fresh = per_incident.select(*fields)
    if stored is None:
        if located:
            fresh = fresh.select(*INCIDENT_COLUMNS, *[F.col(f"_loc.{c}").alias(c)
                                                      for c in LOCATION_COLUMNS])
        return fresh
    return _merge_with_stored(stored, fresh, last_poll, columns, located)


def _merge_with_stored(stored: DataFrame, fresh: DataFrame, last_poll: Column,
                       columns: list[str], located: bool) -> DataFrame:
    t = stored.select(*[F.col(c).alias(f"t_{c}") for c in columns])
    j = t.join(fresh, t["t_incident_id"] == fresh["incident_id"], "full_outer")
    in_t, in_f = F.col("t_incident_id").isNotNull(), F.col("incident_id").isNotNull()
    protected = in_t & F.coalesce(F.col("t_import_status") != AUTO, F.lit(True))
    any_poll = last_poll.isNotNull()
    out = []
    if located:
        # Stored coordinates are final; otherwise new coordinates replace the block.
        take_new = in_f & (~in_t | (F.col("t_lat").isNull() & F.col("_has_geo")))
        for c in LOCATION_COLUMNS:
            out.append(F.when(protected, F.col(f"t_{c}"))
                       .when(take_new, F.col(f"_loc.{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    for c in INCIDENT_COLUMNS:
        t_c, f_c = F.col(f"t_{c}"), F.col(c)
        # Title and start are set once, on insert; everything else follows the polls.
        seen_value = F.when(in_t, t_c).otherwise(f_c) if c in ("title", "date_start") else f_c
        if c == "date_fix":
            absent_value = F.when(any_poll & t_c.isNull(), F.col("t_date_end")).otherwise(t_c)
        else:
            absent_value = t_c
        out.append(F.when(protected, t_c).when(in_f, seen_value).otherwise(absent_value).alias(c))
    return j.select(*out).select(*columns)


def incident_lifecycle(infos: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return apply_polls(stored, merge_phases(parking_messages(infos)))


def lifecycle_changes(stored: DataFrame, infos: DataFrame) -> DataFrame:
    """Dry run: per incident, whether applying the polls inserts, updates or leaves it."""
    from terrastat.operators.reconcile import diff_changes
    after = incident_lifecycle(infos, stored)
    compare = [c for c in INCIDENT_COLUMNS if c != "incident_id"]
    return diff_changes(stored, after, ["incident_id"], compare).select(
        "incident_id", "action", "changed_fields")


def incident_sync_summary(infos: DataFrame) -> DataFrame:
    """Counts of a lifecycle run from an empty table: inserts, updates, resolutions,
    multi-phase incidents and polls without parking messages."""
    merged = merge_phases(parking_messages(infos))
    seen = merged.join(numbered_polls(merged), "poll_id")
    k = last_sequence(seen)
    w = Window.partitionBy("incident_id").orderBy("seq")
    steps = seen.select(
        "incident_id", "seq", "description", "date_end", "phases",
        F.lag("seq").over(w).alias("_prev_seq"),
        F.lag("description").over(w).alias("_prev_desc"),
        F.lag("date_end").over(w).alias("_prev_end"),
        F.lead("seq").over(w).alias("_next_seq"))
    known = F.col("_prev_seq").isNotNull()
    was_fixed = (F.col("seq") - F.col("_prev_seq") > 1) & F.col("_prev_end").isNotNull()
    changed = (~F.col("description").eqNullSafe(F.col("_prev_desc"))
               | ~F.col("date_end").eqNullSafe(F.col("_prev_end")) | was_fixed)
    missed_next = F.coalesce(F.col("_next_seq") - F.col("seq") > 1, F.col("seq") < k)
    # The poll number comes from a range-partitioned numbering, which Spark
    # treats as nondeterministic; the flag is computed before the aggregate.
    steps = steps.withColumn("_resolved", missed_next & F.col("date_end").isNotNull())
    counts = steps.agg(
        F.count_if(~known).alias("inserted"),
        F.count_if(known & changed).alias("updated"),
        F.count_if("_resolved").alias("resolved"),
        F.count_distinct(F.when(F.col("phases") >= 2, F.col("incident_id"))).alias("multi_phase"))
    all_polls = infos.select("poll_id").distinct()
    skipped = all_polls.join(merged.select("poll_id").distinct(), "poll_id", "left_anti") \
        .agg(F.lit("polls_skipped").alias("metric"), F.count(F.lit(1)).cast("long").alias("value"))
    metrics = ["inserted", "updated", "resolved", "multi_phase"]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                      for m in metrics])
    return counts.select(F.explode(pairs).alias("_m")).select("_m.*").unionByName(skipped)


# --- stops and districts ---------------------------------------------------

def stop_key(name="name") -> Column:
    """Stop name trimmed and lower-cased, so case and padding do not matter."""
    return F.lower(strip_text(name))


def _coordinate(c) -> Column:
    text = strip_text(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def stop_lookup(stops: DataFrame) -> DataFrame:
    """``(stop_key, lat, lon)``: per stop name the valid row read last (greatest stop_row)."""
    rows = stops.select(stop_key().alias("stop_key"), "stop_row",
                        _coordinate("wgs84_lat").alias("lat"),
                        _coordinate("wgs84_lon").alias("lon"))
    valid = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = valid.groupBy("stop_key").agg(F.max_by(F.struct("lat", "lon"), "stop_row").alias("_c"))
    return best.select("stop_key", "_c.lat", "_c.lon")


def stop_districts(stops: DataFrame, districts: DataFrame) -> DataFrame:
    """Each geocoded stop with the district whose polygon strictly contains it."""
    return join_point_in_polygon(stop_lookup(stops), districts, "number", out="district")


# --- places and the full pipeline ------------------------------------------

def incident_locations(infos: DataFrame) -> DataFrame:
    """Place and category named in each distinct parking message text.

    Messages repeat in every poll while an incident lasts, so the distinct
    (name, description) pairs are classified once.
    """
    msgs = parking_messages(infos).select("name", "description").distinct()
    found = msgs.select("name", incident_id().alias("incident_id"), "description",
                        classify_place("description").alias("_p"))
    return found.select("incident_id", "name", "description",
                        F.col("_p.address").alias("address"),
                        F.col("_p.category").alias("address_category"))


def locate_places(places: DataFrame, stops: DataFrame, districts: DataFrame,
                  edges: DataFrame | None = None, nodes: DataFrame | None = None,
                  cache: DataFrame | None = None, gazetteer: DataFrame | None = None,
                  corrections: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Coordinates, full address and district per distinct ``(address, address_category)``.

    Stops use the stop gazetteer; crossings the given ``corrections``
    (``address, lat, lon``), else the street graph (if given); house numbers and squares the cache and address
    gazetteer (if given); bare streets stay unlocated. Returns the located
    places and the new address cache (None without a gazetteer).
    """
    spark = places.sparkSession
    distinct = places.select("address", "address_category").where(F.col("address").isNotNull()) \
        .distinct()
    cat = F.col("address_category")
    hits = geocode_stops(distinct.where(cat == STOP), stop_lookup(stops)) \
        .select("address", F.lit(STOP).alias("address_category"), "lat", "lon",
                F.lit(None).cast("string").alias("address_full"))
    crossing_cats = [CROSSING, CROSSING_INFERRED]
    crossing_places = distinct.where(cat.isin(*crossing_cats))
    if corrections is None:
        corrections = spark.createDataFrame([], "address string, lat double, lon double")
    overrides = crossing_places.join(corrections, "address")
    found = [hits, overrides.select("address", "address_category", "lat", "lon",
                                    F.lit(None).cast("string").alias("address_full"))]
    if edges is not None and nodes is not None:
        graph_hits = geocode_crossings(
            crossing_places.join(overrides.select("address"), "address", "left_anti"), edges, nodes)
        found.append(crossing_places.join(graph_hits, "address").select(
            "address", "address_category", "lat", "lon",
            F.lit(None).cast("string").alias("address_full")))
    new_cache = None
    if gazetteer is not None:
        addresses = distinct.where(cat.isin(STREET_NUMBER, SQUARE))
        if cache is None:
            cache = spark.createDataFrame([], "full_address string, lat double, lon double")
        located, new_cache = geocode_cached(addresses, cache, gazetteer)
        found.append(addresses.join(located, "address").select(
            "address", "address_category", "lat", "lon", F.col("full_address").alias("address_full")))
    all_found = found[0]
    for f in found[1:]:
        all_found = all_found.unionByName(f)
    placed = distinct.join(all_found.where(F.col("lat").isNotNull()),
                           ["address", "address_category"], "left")
    with_district = join_point_in_polygon(placed, districts, "number", out="district")
    return with_district, new_cache


def street_network(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(edges, nodes)`` of a street graph file: rows in file order (``row_no``), each a node or an edge.

    Of a node that the file lists twice, the first position counts.
    """
    nodes = graph.where("kind = 'node' and node_id is not null and lat is not null and lon is not null") \
        .groupBy("node_id").agg(F.min("row_no").alias("node_row"), F.min_by(F.struct("lat", "lon"), "row_no").alias("_p")) \
        .select("node_id", "node_row", "_p.lat", "_p.lon")
    return graph.where("kind = 'edge'").select("name", "node_from", "node_to"), nodes


def named_places(infos: DataFrame, *categories: str) -> DataFrame:
    """Distinct ``address`` and ``address_category`` of places that parking messages name."""
    return incident_locations(infos).where(F.col("address_category").isin(*categories)) \
        .select("address", "address_category").distinct()


def crossing_positions(infos: DataFrame, graph: DataFrame) -> DataFrame:
    """Each crossing named in a parking message, with its position (null if the graph has none)."""
    places = named_places(infos, CROSSING, CROSSING_INFERRED).select("address").distinct()
    return places.join(geocode_crossings(places, *street_network(graph)), "address", "left")


def address_positions(infos: DataFrame, addresses: DataFrame, cache: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Positions of the house numbers and squares that parking messages name, and the address cache to store.

    ``addresses`` holds the gazetteer and the look-ups known so far (``origin``), unless a ``cache`` written by
    an earlier run is given. Look-ups that found nothing are in the cache too, so no address is looked up twice.
    """
    columns = ["full_address", "lat", "lon"]
    if cache is None:
        cache = addresses.where("origin = 'cache'").select(*columns)
    return geocode_cached(named_places(infos, STREET_NUMBER, SQUARE), cache,
                          addresses.where("origin = 'gazetteer'").select(*columns))


def parking_incidents(infos: DataFrame, stops: DataFrame, districts: DataFrame,
                      stored: DataFrame | None = None, **lookups) -> DataFrame:
    """Incident table with location: merge phases per poll, classify and geocode the
    place, find the district, then open, update and resolve incidents.

    ``lookups`` are the optional street graph (``edges``, ``nodes``) and
    address ``cache`` / ``gazetteer`` of :func:`locate_places`.
    """
    # The merged polls feed the place lookups, the poll numbering and the
    # lifecycle; a reliable checkpoint in the shared work folder computes them
    # once instead of once per branch, cuts the lineage and survives the loss
    # of an executor.
    work_dir(infos.sparkSession)
    merged = merge_phases(parking_messages(infos)).checkpoint()
    # An incident repeats its text in every poll: classify each distinct text once.
    texts = merged.select("description").distinct().where(F.col("description").isNotNull())
    texts = texts.withColumn("_p", classify_place("description")).select(
        "description", F.col("_p.address").alias("address"),
        F.col("_p.category").alias("address_category"))
    merged = merged.join(texts, "description", "left")
    places, _ = locate_places(merged, stops, districts, **lookups)
    # The lifecycle reads its input twice (poll numbering, then the merge);
    # the located records are checkpointed so the lookups run once.
    located = merged.join(places, ["address", "address_category"], "left").checkpoint()
    return apply_polls(stored, located)


def geocode_failures(incidents: DataFrame) -> DataFrame:
    """Incidents whose place was named but could not be located."""
    return incidents.where(F.col("address").isNotNull() & F.col("lat").isNull())


def geocode_failure_report(incidents: DataFrame) -> DataFrame:
    """Per place category: incidents with a named place, those left unlocated, and
    their share, to show which lookups (stops, crossings, addresses) need work."""
    named = incidents.where(F.col("address").isNotNull())
    counts = named.groupBy("address_category").agg(
        F.count(F.lit(1)).alias("named"),
        F.count_if(F.col("lat").isNull()).alias("unlocated"))
    return counts.select(
        "address_category", F.col("named").cast("long"), F.col("unlocated").cast("long"),
        F.bround(F.col("unlocated").cast("decimal(20,0)") / F.col("named"), 4)
        .cast("double").alias("unlocated_share"))


def line_disruption_minutes(infos: DataFrame, tz: str = "Europe/Vienna") -> DataFrame:
    """Minutes per transit line and local calendar month in which parked cars disrupted it.

    An incident lasts from its earliest start to its latest end over all polls and phases; without an end after
    the start it is left out. Time in which several incidents disrupt a line counts once. ``incidents`` counts
    those of the month.
    """
    spans = parking_messages(infos).groupBy(incident_id().alias("incident_id")).agg(
        F.min(F.unix_micros(parse_instant("time_start"))).alias("start"),
        F.max(F.unix_micros(parse_instant("time_end"))).alias("end"),
        F.array_distinct(F.flatten(F.collect_set(F.coalesce("related_lines", F.array())))).alias("lines")).where("end > start")
    first, last = (F.trunc(local_date(F.timestamp_micros(c), tz), "month") for c in ("start", "end"))
    months = spans.select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    pieces = months.select(
        "incident_id", "month", F.explode("lines").alias("line"), F.greatest("start", local_midnight("month", tz)).alias("start"),
        F.least("end", local_midnight(F.add_months("month", 1), tz)).alias("end")).where("end > start and line is not null")
    before = Window.partitionBy("line", "month").orderBy("start", "end", "incident_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.max("end").over(before), F.col("start"))
    added = pieces.withColumn("added", F.greatest(F.lit(0), F.col("end") - F.greatest("start", known)))
    return added.groupBy("line", "month").agg((F.sum("added") / 60e6).alias("minutes"), F.count("*").alias("incidents"))


# --- jobs over a landed folder ----------------------------------------------

def run_parking_keyword_filter(spark, folder: str) -> DataFrame:
    """Parking messages per poll."""
    return parking_keyword_filter(read_table(spark, folder, "traffic_infos"))


def run_incident_phase_ids(spark, folder: str) -> DataFrame:
    """Incident id and phase of every message name."""
    return incident_phase_ids(read_table(spark, folder, "traffic_infos"))


def run_incident_merge_phases(spark, folder: str) -> DataFrame:
    """Parking incidents merged per poll."""
    return incident_merge_phases(read_table(spark, folder, "traffic_infos"))


def run_incident_lifecycle(spark, folder: str) -> DataFrame:
    """Incident table after every poll, from an empty table."""
    return incident_lifecycle(read_table(spark, folder, "traffic_infos"))


def run_incident_sync_summary(spark, folder: str) -> DataFrame:
    """Counts of a full lifecycle run."""
    return incident_sync_summary(read_table(spark, folder, "traffic_infos"))


def run_stop_lookup(spark, folder: str) -> DataFrame:
    """Stop gazetteer keyed by normalised name."""
    return stop_lookup(read_table(spark, folder, "transit_stops"))


def run_stop_districts(spark, folder: str) -> DataFrame:
    """District of every geocoded stop."""
    return stop_districts(read_table(spark, folder, "transit_stops"),
                          read_table(spark, folder, "city_districts"))


def run_incident_locations(spark, folder: str) -> DataFrame:
    """Place and category of every distinct parking message."""
    return incident_locations(read_table(spark, folder, "traffic_infos"))


def run_geocode_failure_report(spark, folder: str) -> DataFrame:
    """Unlocated parking incidents per place category, after every poll."""
    return geocode_failure_report(run_parking_incidents(spark, folder))


def run_parking_incidents(spark, folder: str) -> DataFrame:
    """Located parking incidents after every poll, from an empty table."""
    edges, nodes = street_network(read_table(spark, folder, "street_graph"))
    known = read_table(spark, folder, "addresses")
    return parking_incidents(read_table(spark, folder, "traffic_infos"),
                             read_table(spark, folder, "transit_stops"),
                             read_table(spark, folder, "city_districts"), edges=edges, nodes=nodes,
                             cache=known.where("origin = 'cache'"), gazetteer=known.where("origin = 'gazetteer'"))


def run_geocode_crossings(spark, folder: str) -> DataFrame:
    """Positions of the crossings that parking messages name."""
    return crossing_positions(read_table(spark, folder, "traffic_infos"), read_table(spark, folder, "street_graph"))


def run_geocode_cached(spark, folder: str) -> DataFrame:
    """Positions of the addresses that parking messages name."""
    return address_positions(read_table(spark, folder, "traffic_infos"), read_table(spark, folder, "addresses"))[0]


def run_line_disruption_minutes(spark, folder: str) -> DataFrame:
    """Monthly balance of minutes lost per transit line."""
    return line_disruption_minutes(read_table(spark, folder, "traffic_infos"))
