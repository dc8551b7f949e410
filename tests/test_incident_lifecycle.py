"""The per-incident lifecycle must equal applying every poll in order, one at a time."""

import os

import pandas as pd
import pytest

from terrastat.plans import transit


def _instant(text):
    if text is None:
        return None
    ts = pd.to_datetime(text, utc=True, format="ISO8601")
    return ts.tz_convert(None)


def _replay(folder):
    """Brute force: apply the polls in order to a dictionary of incidents."""
    infos = pd.read_parquet(os.path.join(folder, "traffic_infos.parquet"))
    text = (infos["title"].fillna("") + " " + infos["description"].fillna("")).str.lower()
    kw = infos[text.str.contains("falschparker", regex=False)].copy()
    kw = kw.drop_duplicates(subset=["poll_id", "name"])
    kw["incident_id"] = kw["name"].str.replace(r"-F[0-9]+$", "", regex=True)
    digits = kw["name"].str.extract(r"-F([0-9]+)$")[0]
    kw["phase"] = digits.fillna("0").astype(int)
    polls = (infos.groupby("poll_id")["polled_at"].min().reset_index()
             .sort_values(["polled_at", "poll_id"]))
    state, counts = {}, dict(inserted=0, updated=0, resolved=0, polls_skipped=0)
    multi = set()
    for poll_id in polls["poll_id"]:
        rows = kw[kw["poll_id"] == poll_id]
        if rows.empty:
            counts["polls_skipped"] += 1
            continue
        present = set()
        for inc, grp in rows.groupby("incident_id"):
            present.add(inc)
            if grp["name"].nunique() >= 2:
                multi.add(inc)
            top = grp.sort_values(["phase", "name"]).iloc[-1]
            starts = [s for s in (_instant(t) for t in grp["time_start"]) if s is not None]
            ends = [e for e in (_instant(t) for t in grp["time_end"]) if e is not None]
            rec = dict(title=top["title"], description=top["description"],
                       date_start=min(starts) if starts else None,
                       date_end=max(ends) if ends else None)
            if inc not in state:
                state[inc] = dict(rec, date_fix=None)
                counts["inserted"] += 1
            else:
                old = state[inc]
                if (old["description"] != rec["description"] or old["date_end"] != rec["date_end"]
                        or old["date_fix"] is not None):
                    counts["updated"] += 1
                old.update(description=rec["description"], date_end=rec["date_end"], date_fix=None)
        for inc, old in state.items():
            if inc not in present and old["date_fix"] is None and old["date_end"] is not None:
                old["date_fix"] = old["date_end"]
                counts["resolved"] += 1
    counts["multi_phase"] = len(multi)
    return state, counts


def _same(a, b):
    if a is None or (not isinstance(a, str) and pd.isna(a)):
        return b is None or (not isinstance(b, str) and pd.isna(b))
    return pd.Timestamp(a) == pd.Timestamp(b) if not isinstance(a, str) else a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replayed(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, _replay(folder)


def test_final_state_matches_replay(spark, replayed):
    folder, (state, _) = replayed
    got = transit.run_incident_lifecycle(spark, folder).toPandas()
    assert set(got["incident_id"]) == set(state)
    assert (got["import_status"] == "auto").all()
    for rec in got.to_dict("records"):
        exp = state[rec["incident_id"]]
        for col in ["title", "description", "date_start", "date_end", "date_fix"]:
            assert _same(rec[col], exp[col]), (rec["incident_id"], col, rec[col], exp[col])


def test_summary_matches_replay(spark, replayed):
    folder, (_, counts) = replayed
    got = {r["metric"]: r["value"] for r in transit.run_incident_sync_summary(spark, folder).collect()}
    assert got == counts


def test_protected_rows_are_never_changed(spark, folder):
    infos = spark.read.parquet(os.path.join(folder, "traffic_infos.parquet"))
    full = transit.incident_lifecycle(infos)
    some = full.limit(5).collect()
    stored = spark.createDataFrame(
        [(r["incident_id"], "kept", None, None, None, None, "manual") for r in some],
        full.schema)
    after = transit.incident_lifecycle(infos, stored)
    kept = after.where("import_status = 'manual'").collect()
    assert len(kept) == len(some) and all(r["title"] == "kept" for r in kept)


def test_incremental_batches_equal_one_run(spark, folder):
    """Applying the polls in two batches gives the same table as one run."""
    infos = spark.read.parquet(os.path.join(folder, "traffic_infos.parquet"))
    cut = infos.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY poll_id) AS p").first()["p"]
    first = transit.incident_lifecycle(infos.where(f"poll_id <= {cut}"))
    second = transit.incident_lifecycle(infos.where(f"poll_id > {cut}"), first)
    one = transit.incident_lifecycle(infos)
    cols = transit.INCIDENT_COLUMNS
    assert second.select(*cols).exceptAll(one.select(*cols)).count() == 0
    assert one.select(*cols).exceptAll(second.select(*cols)).count() == 0


def test_phases_merge_in_one_shuffle(spark):
    """Texts of messages are long; counting the phases must not move them twice."""
    # Made-up messages: two phases of one incident, the first of them delivered twice.
    rows = [(1, "2024-01-01 08:00:00", name, "Falschparker", text, "2024-01-01T07:00:00Z", None, ["5"], [7])
            for name, text in (("ST-1", "alt"), ("ST-1", "alt"), ("ST-1-F2", "neu"))]
    infos = spark.createDataFrame(rows, "poll_id long, polled_at string, name string, title string, description string,"
                                        " time_start string, time_end string, related_lines array<string>, related_stops array<long>")
    merged = transit.merge_phases(infos)
    assert [(r.incident_id, r.description, r.phases) for r in merged.collect()] == [("ST-1", "neu", 2)]
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(") == 2  # before and after the one shuffle
