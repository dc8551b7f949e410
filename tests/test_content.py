"""Content jobs: news from chat messages, translations and donation totals.

All messages, accounts, ledgers and texts below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from terrastat.plans import content as ct

MSG = ("channel string, ts string, user string, text string, "
       "attachments array<struct<text: string, fallback: string, pretext: string>>, "
       "reactions array<struct<name: string, count: int>>")
NEWS = ("slack_message_id string, status string, author string, sites string, "
        "translations array<struct<languages_code: string, text: string>>")


def test_markup_rendering_in_rule_order(spark):
    df = spark.createDataFrame(
        [("Hi <@U123> &amp; <!CHANNEL>: see <https://a.org/x|the *site*> or <https://b.org> "
          "*bold* _it_ ~gone~ &apos;q&apos; <#C1|news>",)], "t string")
    out = df.select(ct.render_html(F.col("t")).alias("h")).first().h
    assert out == ('Hi <span>@U123</span> & <span>@channel</span>: see '
                   '<a href="https://a.org/x">the <strong>site</strong></a> or '
                   '<a href="https://b.org">https://b.org</a> <strong>bold</strong> <em>it</em> '
                   "<del>gone</del> 'q' <a href=\"#\">news</a>")


def test_render_html_leaves_addresses_and_escaped_elements_alone(spark):
    df = spark.createDataFrame(
        [("<https://a.org/_x_/b_c_d> snake_case_name &lt;script&gt; 2*3*4 <mailto:a@b.org|*mail*>",)], "t string")
    assert df.select(ct.render_html(F.col("t")).alias("h")).first().h == (
        '<a href="https://a.org/_x_/b_c_d">https://a.org/_x_/b_c_d</a> snake_case_name '
        '&lt;script&gt; 2*3*4 <a href="mailto:a@b.org"><strong>mail</strong></a>')


def test_message_text_signatures_and_attachments(spark):
    df = spark.createDataFrame([
        ("c", "1", "u", "Body text\n*Sent using* <@U9>", [("att", None, "  "), (None, "fb", "pre")],
         [])], MSG)
    assert df.select(ct.assemble_message_text(signature=r"\*Sent using\* <@\w+>").alias("t")).first().t == "Body text\natt\nfb\npre"


def test_sites_and_approval(spark):
    rows = [("c", "1", "u", "x", None, [("+1", 1), ("flag-de", 1)]),
            ("c", "2", "u", "x", None, [("+1", 0), ("at", 1)]),
            ("c", "3", "u", "x", None, [("de", 1), ("at", 2)]),
            ("c", "4", "u", "x", None, None)]
    got = {r.ts: (r.ok, r.sites) for r in spark.createDataFrame(rows, MSG).select(
        "ts", ct.is_approved().alias("ok"), ct.target_sites().alias("sites")).collect()}
    assert got == {"1": (True, "de"), "2": (False, "at"), "3": (False, "at,de"),
                   "4": (False, "at,de")}


def test_news_publication_earliest_approved_unpublished(spark):
    msgs = spark.createDataFrame([
        ("c", "10.5", "u1", "first", None, [("+1", 1)]),
        ("c", "9.0", "u1", "published already", None, [("+1", 1)]),
        ("c", "11", "u2", "later", None, [("+1", 2), ("at", 1)]),
        ("c", "8", "u1", "", None, [("+1", 1)]),
        ("c", "7", "u1", "not approved", None, []),
        ("d", "3", "u9", "other channel", None, [("+1", 1)])], MSG)
    stored = spark.createDataFrame([("9.0", "published", None, "at,de", [])], NEWS)
    profiles = spark.createDataFrame([("u1", "a@x.org")], "user string, email string")
    users = spark.createDataFrame([("id2", "a@x.org"), ("id1", "a@x.org")],
                                  "id string, email string")
    out = {r.slack_message_id: r for r in ct.news_publication(msgs, stored, profiles,
                                                              users).collect()}
    assert set(out) == {"9.0", "10.5", "3"}
    assert out["10.5"].author == "id1" and out["10.5"].sites == "at,de"
    assert out["10.5"].translations[0].text == "first"
    assert out["3"].author is None


def test_missing_translations_and_fields(spark):
    recs = spark.createDataFrame([
        ("r1", [json.dumps({"id": 5, "languages_code": "DE", "title": "Hallo", "body": " ",
                            "items": [{"label": "Eins", "link": "/x"}], "n": 3,
                            "news_id": "r1"})]),
        ("r2", []),
        ("r3", [json.dumps({"languages_code": "de", "title": "A"}),
                json.dumps({"languages_code": "en", "title": "B"})])],
        "id string, translations array<string>")
    langs = spark.createDataFrame([("de",), ("EN",)], "code string")
    missing = ct.find_missing_translations(recs, langs)
    assert sorted((r.id, r.language) for r in missing.collect()) == [("r1", "en")]
    fields = missing.select(F.explode(ct.translatable_fields("base", "news")).alias("f")) \
        .select("f.*").collect()
    assert sorted((f.field, f.is_list) for f in fields) == [("items", True), ("title", False)]


def fake_translate(text, lang):
    """A made-up translator: tags the text, fails on the word 'boom'."""
    if "boom" in text:
        raise RuntimeError("translator down")
    return f"  [{lang}] {text}  "


def test_translate_fields_trims_and_keeps_failures(spark):
    df = spark.createDataFrame([("a", "Hallo", "en"), ("b", "Hallo", "en"), ("c", "boom", "en")],
                               "k string, text string, language string")
    out = {r.k: (r.translated, r.failed) for r in ct.translate_fields(df, fake_translate).collect()}
    assert out == {"a": ("[en] Hallo", False), "b": ("[en] Hallo", False), "c": ("boom", True)}


def test_translate_nested_keeps_key_and_link(spark):
    doc = {"title": "Hallo", "key": "k1", "items": [{"label": "Eins", "link": "/x"}, 3, " "]}
    docs = spark.createDataFrame([("d1", "en", json.dumps(doc))],
                                 "id string, language string, json string")
    out = json.loads(ct.translate_nested(docs, fake_translate).first().translated_json)
    assert out == {"title": "[en] Hallo", "key": "k1",
                   "items": [{"label": "[en] Eins", "link": "/x"}, 3, " "]}


def test_translation_backfill_appends_rows(spark):
    recs = spark.createDataFrame([("r1", [json.dumps({"languages_code": "de", "title": "Hallo",
                                                      "tags": ["Eins", "Zwei"]})])],
                                 "id string, translations array<string>")
    langs = spark.createDataFrame([("de",), ("en",)], "code string")
    stored = spark.createDataFrame([], "record_id string, languages_code string, field string, "
                                       "text string, failed boolean")
    out = {r.field: r.text for r in ct.translation_backfill(recs, langs, stored, fake_translate,
                                                           "pages").collect()}
    assert out["title"] == "[en] Hallo"
    assert json.loads(out["tags"]) == ["[en] Eins", "[en] Zwei"]


def test_donation_totals_half_even_and_rejects(spark):
    ledgers = spark.createDataFrame([
        ("org", 2024, [(40400, 12350.0), (40400, 1.0)]),
        ("org", 2024, [(1, 5.0), (40400, 250.0)]),
        ("org", 2025, [(1, 5.0)]),
        ("other", 2024, [(40400, None)])],
        "organisation string, year int, accountBalances array<struct<account: int, balance: double>>")
    stored = spark.createDataFrame([("org", 2023, 7)], "organisation string, year int, euros long")
    totals, rejects = ct.donation_totals(ledgers, stored)
    assert {(r.organisation, r.year): r.euros for r in totals.collect()} == {
        ("org", 2023): 7, ("org", 2024): 126}
    assert sorted(r.reject_reason for r in rejects.collect()) == [
        "account not found", "balance missing or not numeric"]
