"""Place extraction, classification and geocoding on small hand-made rows.

The descriptions and street names below are made up for the test.
"""

from pyspark.sql import functions as F

from terrastat.functions.places import classify_place
from terrastat.operators.geocode import geocode_cached, geocode_crossings


def _classify(spark, texts, **options):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    return [tuple(r) for r in df.select(classify_place("d", **options).alias("p")).select("p.*").collect()]


def test_place_categories(spark):
    got = _classify(spark, [
        "im Haltestellenbereich Bachberg SU. Die Linie 5 ist unterbrochen.",
        "Wegen eines Falschparkers am Ahornplatz ist die Linie 2 unterbrochen.",
        "im Bereich Lindgasse 12. Es kommt zu Verzögerungen.",
        "im Bereich Feldweg. Kurzführung.",
        "im Bereich Sonnstraße Kirchgasse. Die Linie 5 ist unterbrochen.",
        "im Bereich Sonnstraße # Kirchgasse ist die Linie 5 unterbrochen.",
        "im Bereich Sonnweg # Richtung Zentrum. Kurzführung.",
        "in der Feldweg Richtung Zentrum. Kurzführung.",
        "Wegen eines Falschparkers am Ahornplatz bleibt die Linie 31 unterbrochen.",
        "Wegen eines Falschparkers in LindGasse. Kurzführung.",
        "Wegen Bauarbeiten in Kürze am Dr.-Holz-Ring 12a kein Betrieb.",
        "im Bereich Platz der Linden Fahrtrichtung Markt. Kurzführung.",
        "Fahrtbehinderung. Bitte Durchsagen beachten.",
        None,
    ])
    assert got == [
        ("Bachberg", "haltestelle"),
        ("Ahornplatz", "platz"),
        ("Lindgasse 12", "strasse_hausnummer"),
        ("Feldweg", "nur_strasse_ohne_nr"),
        ("Sonnstraße # Kirchgasse", "kreuzung_2"),
        ("Sonnstraße # Kirchgasse", "kreuzung"),
        ("Sonnweg", "nur_strasse_ohne_nr"),
        ("Feldweg", "nur_strasse_ohne_nr"),
        ("Ahornplatz", "platz"),
        ("LindGasse", "nur_strasse_ohne_nr"),
        ("Dr.-Holz-Ring 12a", "strasse_hausnummer"),
        ("Platz der Linden", "nur_strasse_ohne_nr"),
        (None, None),
        (None, None),
    ]


def test_spellings_are_put_right(spark):
    assert _classify(spark, ["im Bereich Lintgasse 3. Kurzführung."], spellings=[("Lintgasse", "Lindgasse")]) \
        == [("Lindgasse 3", "strasse_hausnummer")]


def test_every_text_form_of_the_messages(spark, folder):
    """No verb, line or direction ends up in an address, and only texts without a place have none."""
    texts = spark.read.parquet(f"{folder}/traffic_infos.parquet").select("description").distinct()
    found = texts.select("description", classify_place("description").alias("p")).select("description", "p.*")
    assert found.where(r"address rlike '(^| )(?!der |des )[a-zäöü]|Linie|Richtung|[.]$'").isEmpty()
    assert found.where("address is null and description rlike '[Bb]ereich |Falschparkers |^in der '").isEmpty()


def test_far_apart_street_words_are_not_a_crossing(spark):
    text = "im Bereich Sonnstraße zwischen dem alten Markt und der neuen Kirchgasse. x"
    (address, category), = _classify(spark, [text])
    assert category == "nur_strasse_ohne_nr" and "#" not in address


def test_crossing_is_first_shared_node(spark):
    edges = spark.createDataFrame(
        [("Sonnstraße", 1, 2), ("Sonnstraße", 2, 3), ("Obere Kirchgasse", 3, 4),
         ("Kirchgasse", 9, 2), ("Feldweg", 4, 5)],
        "name string, node_from long, node_to long")
    nodes = spark.createDataFrame(
        [(3, 0, 48.3, 16.3), (2, 1, 48.2, 16.2), (4, 2, 48.4, 16.4), (5, 3, 48.5, 16.5)],
        "node_id long, node_row long, lat double, lon double")
    places = spark.createDataFrame(
        [("Sonnstraße # kirchgasse",), ("Feldweg # Nirgendgasse",), ("A # B # C",)], "address string")
    got = {r.address: (r.lat, r.lon) for r in geocode_crossings(places, edges, nodes).collect()}
    # Nodes 2 and 3 are shared; node 3 comes first in file order.
    assert got == {"Sonnstraße # kirchgasse": (48.3, 16.3)}


def test_cache_resolves_only_missing_and_remembers_misses(spark):
    places = spark.createDataFrame([("Lindgasse 12",), ("Ahornplatz",), ("Feldweg 1",)], "address string")
    cache = spark.createDataFrame([("Ahornplatz, Wien, Österreich", 48.1, 16.1)],
                                  "full_address string, lat double, lon double")
    gazetteer = spark.createDataFrame(
        [("Lindgasse 12, Wien, Österreich", 48.2, 16.2), ("Ahornplatz, Wien, Österreich", 0.0, 0.0)],
        "full_address string, lat double, lon double")
    located, new_cache = geocode_cached(places, cache, gazetteer)
    got = {r.address: (r.full_address, r.lat) for r in located.collect()}
    assert got == {"Lindgasse 12": ("Lindgasse 12, Wien, Österreich", 48.2),
                   "Ahornplatz": ("Ahornplatz, Wien, Österreich", 48.1),
                   "Feldweg 1": (None, None)}
    misses = new_cache.where(F.col("lat").isNull()).collect()
    assert [r.full_address for r in misses] == ["Feldweg 1, Wien, Österreich"]
    assert new_cache.count() == 3


def test_geocode_failure_report_adds_up(spark, folder):
    from terrastat.plans import transit
    incidents = transit.run_parking_incidents(spark, folder)
    report = {r.address_category: r for r in transit.geocode_failure_report(incidents).collect()}
    named = incidents.where("address IS NOT NULL")
    assert sum(r.named for r in report.values()) == named.count()
    assert sum(r.unlocated for r in report.values()) == transit.geocode_failures(incidents).count()
    for r in report.values():
        assert 0.0 <= r.unlocated_share <= 1.0


def test_crossings_match_a_search_of_the_whole_graph(spark, folder):
    """Every crossing named in the messages, against a loop over all street sections."""
    from terrastat.plans import transit
    graph = spark.read.parquet(f"{folder}/street_graph.parquet").orderBy("row_no").collect()
    nodes = {}
    for row in graph:
        if row.kind == "node" and row.lat is not None and row.lon is not None:
            nodes.setdefault(row.node_id, (row.row_no, row.lat, row.lon))
    edges = [((r.name or "").lower(), {r.node_from, r.node_to}) for r in graph if r.kind == "edge"]
    infos = spark.read.parquet(f"{folder}/traffic_infos.parquet")
    got = {r.address: r.lat and (r.lat, r.lon) for r in
           transit.crossing_positions(infos, spark.createDataFrame(graph)).collect()}

    def ends(street):
        return set().union(*(both for name, both in edges if street.strip().lower() in name))

    expected = {}
    for address in got:
        shared = [nodes[n] for n in set.intersection(*map(ends, address.split("#"))) if n in nodes]
        expected[address] = min(shared)[1:] if shared else None
    assert got == expected and sum(x is not None for x in got.values()) > 5


def test_second_geocoding_run_looks_nothing_up(spark, folder):
    from terrastat.plans import transit
    infos, addresses = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("traffic_infos", "addresses"))
    first, cache = transit.address_positions(infos, addresses)
    again, same = transit.address_positions(infos, addresses.where("origin = 'cache'"), cache)  # no gazetteer left
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    assert same.count() == cache.count() and first.where("lat is null").count() > 0


def test_places_do_not_meet_every_node_of_their_streets(spark):
    places = spark.createDataFrame([("Ring # Gasse",)], "address string")
    edges = spark.createDataFrame([("Ring", 1, 2), ("Gasse", 2, 3)], "name string, node_from long, node_to long")
    nodes = spark.createDataFrame([(n, n, 48.0 + n, 16.0) for n in (1, 2, 3)], "node_id long, node_row long, lat double, lon double")
    found = geocode_crossings(places, edges, nodes)
    assert [tuple(r) for r in found.collect()] == [("Ring # Gasse", 50.0, 16.0)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("address#" in line and "_node#" in line for line in joins)


def test_two_meeting_streets_are_one_pair(spark):
    """Which name a place says first doesn't matter, so a pair of streets is gathered once."""
    places = spark.createDataFrame([("Ring # Gasse",), ("Gasse # Ring",), ("Gasse # Gasse",)], "address string")
    edges = spark.createDataFrame([("Ring", 1, 2), ("Gasse", 2, 3)], "name string, node_from long, node_to long")
    nodes = spark.createDataFrame([(n, n, 48.0 + n, 16.0) for n in (1, 2, 3)], "node_id long, node_row long, lat double, lon double")
    found = geocode_crossings(places, edges, nodes)
    assert {r.address: r.lat for r in found.collect()} == {p: 50.0 for p in ("Ring # Gasse", "Gasse # Ring", "Gasse # Gasse")}
    pairs = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "Aggregate [_name#" in line and "_other#" in line]
    assert len(pairs) == 1 and "min(node_row#" in pairs[0] and "lat#" not in pairs[0]
