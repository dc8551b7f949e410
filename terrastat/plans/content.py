"""Dashboard content: news from chat messages, translations, donation totals.

- News: chat messages become news items. The message text is assembled from
  its body and attachments, approved by a thumbs-up reaction, routed to sites
  by flag reactions, rendered from chat markup to HTML and attributed to the
  author's account. Per channel, the earliest approved, unpublished message
  among the most recent ones is published.
- Translations: every content record lacks translations for some languages;
  each translatable field of its base translation is translated with a
  caller-supplied function. Distinct texts are translated once, on the
  executors, and joined back.
- Donations: ledger balances of one account give whole-euro totals.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.numbers import strip_text
from terrastat.operators.reconcile import insert_missing, upsert_overwrite

# --- message text and markup ---------------------------------------------------

ATTACHMENT_FIELDS = ("text", "fallback", "pretext")
# Marks around emphasised text and the HTML element each stands for.
EMPHASIS = {"*": "strong", "_": "em", "~": "del"}
# Reactions that route a message to one site.
GERMANY_FLAGS = ["de", "flag-de"]
AUSTRIA_FLAGS = ["at", "flag-at"]
APPROVAL = "+1"


def assemble_message_text(text: str = "text", attachments: str = "attachments",
                          signature: str | None = None) -> Column:
    """Body, then each attachment's text, fallback and pretext, without blank ones,
    joined with newlines ('' if nothing is left).

    ``signature`` is a regular expression of what a chat client adds to the end of
    a text; it is cut off each part.
    """
    def part(c: Column) -> Column:
        c = F.coalesce(c, F.lit(""))
        return strip_text(F.regexp_replace(c, f"(?:{signature})\\s*$", "") if signature else c)

    att = F.coalesce(F.col(attachments), F.array())
    parts = F.concat(F.array(part(F.col(text))),
                     F.flatten(F.transform(att, lambda a: F.array(
                         *[part(a[f]) for f in ATTACHMENT_FIELDS]))))
    return F.array_join(F.filter(parts, lambda p: p != ""), "\n")


def unescape_html(c: Column) -> Column:
    """HTML entities to characters (``&apos;`` included), on the JVM. Angle brackets
    stay escaped, so no text turns into an element."""
    fixed = F.regexp_replace(F.regexp_replace(c, "&apos;", "'"), "&(lt|gt);", "&amp;$1;")
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), fixed)


def _reference(inside: Column) -> Column:
    """HTML of what chat markup puts in angle brackets: a kind mark, a target and,
    after a bar, a label."""
    target = F.substring_index(inside, "|", 1)
    name = F.substring(target, 2, 1 << 30)
    label = F.nullif(F.substring(inside, F.length(target) + 2, F.length(inside)), F.lit(""))
    kind = F.substring(inside, 1, 1)
    return (F.when(kind == "@", F.concat(F.lit("<span>@"), F.coalesce(label, name), F.lit("</span>")))
            .when(kind == "!", F.concat(F.lit("<span>@"), F.coalesce(label, F.lower(name)), F.lit("</span>")))
            .when(kind == "#", F.concat(F.lit('<a href="#">'), F.coalesce(label, name), F.lit("</a>")))
            .when(target.rlike("^(https?|mailto):"),
                  F.concat(F.lit('<a href="'), F.replace(target, F.lit('"'), F.lit("%22")), F.lit('">'),
                           F.coalesce(label, target), F.lit("</a>")))
            .otherwise(F.concat(F.lit("&lt;"), inside, F.lit("&gt;"))))


def render_html(c: Column) -> Column:
    """Chat markup to HTML.

    The markup escapes angle brackets in texts, so those left enclose references:
    split there, every second piece is one. Marks of emphasis count only at the
    edges of words, which leaves addresses and names with underscores alone.
    """
    pieces = F.split(c, "[<>]")
    out = F.array_join(F.transform(pieces, lambda piece, at: F.when(at % 2 == 1, _reference(unescape_html(piece)))
                                   .otherwise(unescape_html(piece))), "")
    for mark, element in EMPHASIS.items():
        out = F.regexp_replace(out, rf"(?<![\p{{L}}\p{{N}}/])[{mark}](?=\S)([^{mark}\n]*)(?<=\S)[{mark}](?![\p{{L}}\p{{N}}/])",
                               f"<{element}>$1</{element}>")
    return out


def is_approved(reactions: str = "reactions") -> Column:
    """A thumbs-up with a count above zero."""
    return F.exists(F.coalesce(F.col(reactions), F.array()),
                    lambda r: (r["name"] == APPROVAL) & (r["count"] > 0))


def target_sites(reactions: str = "reactions") -> Column:
    """``de`` or ``at`` if only that country's flag is present, else ``at,de``."""
    names = F.transform(F.coalesce(F.col(reactions), F.array()), lambda r: r["name"])
    de = F.arrays_overlap(names, F.array(*[F.lit(x) for x in GERMANY_FLAGS]))
    at = F.arrays_overlap(names, F.array(*[F.lit(x) for x in AUSTRIA_FLAGS]))
    return F.when(F.coalesce(de, F.lit(False)) & ~F.coalesce(at, F.lit(False)), F.lit("de")) \
        .when(F.coalesce(at, F.lit(False)) & ~F.coalesce(de, F.lit(False)), F.lit("at")) \
        .otherwise(F.lit("at,de"))


def resolve_author(messages: DataFrame, profiles: DataFrame, users: DataFrame,
                   user: str = "user") -> DataFrame:
    """Adds ``author``: chat user to e-mail to the first account (lowest id) with that
    e-mail; any miss gives null. Both dimensions are reduced to one row per key
    first, so the joins never multiply messages."""
    emails = profiles.where(F.col("email").isNotNull()).groupBy("user") \
        .agg(F.min("email").alias("_email"))
    accounts = users.where(F.col("email").isNotNull()).groupBy("email") \
        .agg(F.min("id").alias("author"))
    return messages.join(emails, messages[user] == emails["user"], "left").drop(emails["user"]) \
        .join(accounts, F.col("_email") == accounts["email"], "left") \
        .drop("email", "_email")


def next_publishable(messages: DataFrame, published: DataFrame,
                     per: Sequence[str] = ("channel",), signature: str | None = None) -> DataFrame:
    """Per channel, the earliest message (numeric ``ts``) that has an id, text and
    user, is approved and is not published yet, however old it is."""
    candidates = messages.withColumn("body", assemble_message_text(signature=signature)) \
        .where(F.col("ts").isNotNull() & (F.col("body") != "") & F.col("user").isNotNull()) \
        .where(is_approved()) \
        .join(published.select(F.col("slack_message_id").alias("ts")), "ts", "left_anti")
    order = F.struct(F.col("ts").cast("double"), F.col("ts"))
    return candidates.groupBy(*per).agg(F.min_by(F.struct(*candidates.columns), order)
                                        .alias("_m")).select("_m.*")


def news_publication(messages: DataFrame, stored: DataFrame, profiles: DataFrame,
                     users: DataFrame, signature: str | None = None) -> DataFrame:
    """Next state of the news table with one new published item per channel.

    ``messages``: ``channel, ts, user, text, attachments, reactions``;
    ``stored``: ``slack_message_id, status, author, sites, translations``.
    """
    chosen = next_publishable(messages, stored, signature=signature)
    items = resolve_author(chosen, profiles, users).select(
        F.col("ts").alias("slack_message_id"), F.lit("published").alias("status"), "author",
        target_sites().alias("sites"),
        F.array(F.struct(F.lit("de").alias("languages_code"),
                         render_html(F.col("body")).alias("text"))).alias("translations"))
    return insert_missing(stored.select(*items.columns), items, ["slack_message_id"])


# --- translations ------------------------------------------------------------------

# Fields of a translation record that are never translated.
EXCLUDED_FIELDS = ("id", "languages_code", "created_at", "updated_at")
# Keys whose values stay as they are inside nested JSON.
KEPT_KEYS = ("key", "link")

Translator = Callable[[str, str], str]


def find_missing_translations(records: DataFrame, languages: DataFrame) -> DataFrame:
    """``(id, language, base)``: languages a record has no translation for (case
    ignored); ``base`` is its first translation (JSON text). Records without
    any translation are skipped. ``records``: ``id``, ``translations``
    (array of JSON objects as text); ``languages``: ``code``.

    Each record compares against the array of all codes, a scalar subquery, so
    no join multiplies the records.
    """
    wanted = languages.agg(F.array_sort(F.collect_set(F.lower("code")))).scalar()
    have = records.where(F.size("translations") > 0).select(
        "id", F.get(F.col("translations"), 0).alias("base"),
        F.transform("translations", lambda t: F.lower(F.get_json_object(t, "$.languages_code")))
        .alias("_have"))
    return have.withColumn("_wanted", wanted).select(
        "id", "base", F.explode(F.array_except("_wanted", "_have")).alias("language")).select("id", "language", "base")


def translatable_fields(base: str = "base", table: str | None = None) -> Column:
    """Array of ``(field, text, is_list)``: non-blank strings and lists of a JSON
    object, except the excluded fields and ``<table>_id``."""
    excluded = list(EXCLUDED_FIELDS) + ([f"{table}_id"] if table else [])
    entries = F.map_entries(F.from_json(F.col(base), "map<string,variant>"))
    typed = F.transform(entries, lambda e: F.struct(
        e["key"].alias("field"),
        F.call_function("schema_of_variant", e["value"]).alias("_t"),
        F.call_function("variant_get", e["value"], F.lit("$"), F.lit("string")).alias("_s"),
        F.to_json(e["value"]).alias("_j")))
    kept = F.filter(typed, lambda e: ~e["field"].isin(*excluded) & (
        ((e["_t"] == "STRING") & (F.trim(e["_s"]) != "")) | e["_t"].startswith("ARRAY")))
    return F.transform(kept, lambda e: F.struct(
        e["field"].alias("field"),
        F.when(e["_t"] == "STRING", e["_s"]).otherwise(e["_j"]).alias("text"),
        e["_t"].startswith("ARRAY").alias("is_list")))


def translate_texts(pairs: DataFrame, translate: Translator) -> DataFrame:
    """``(text, language, translated, failed)`` for distinct ``(text, language)``.

    The caller's function runs on the executors over Arrow batches; results
    are trimmed; a failure keeps the original text and sets ``failed``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out, failed = [], []
            for text, lang in zip(frame["text"], frame["language"]):
                try:
                    result = translate(text, lang)
                    out.append(result.strip() if isinstance(result, str) else text)
                    failed.append(not isinstance(result, str))
                except Exception:  # the translator's own failure keeps the text
                    out.append(text)
                    failed.append(True)
            yield frame.assign(translated=out, failed=failed)

    distinct = pairs.select("text", "language").where(F.col("text").isNotNull()).distinct()
    return distinct.mapInPandas(run, "text string, language string, translated string, "
                                     "failed boolean")


def translate_fields(fields: DataFrame, translate: Translator) -> DataFrame:
    """``fields`` (any keys, ``text``, ``language``) with ``translated`` and ``failed``."""
    done = translate_texts(fields, translate)
    return fields.join(done, ["text", "language"], "left")


def _leaves(doc, path=()):
    """(path, text) of every non-blank string leaf outside the kept keys."""
    if isinstance(doc, dict):
        for k, v in doc.items():
            if k not in KEPT_KEYS:
                yield from _leaves(v, path + (k,))
    elif isinstance(doc, list):
        for i, v in enumerate(doc):
            yield from _leaves(v, path + (i,))
    elif isinstance(doc, str) and doc.strip():
        yield path, doc


def _replace(doc, texts, path=()):
    if isinstance(doc, dict):
        return {k: (v if k in KEPT_KEYS else _replace(v, texts, path + (k,)))
                for k, v in doc.items()}
    if isinstance(doc, list):
        return [_replace(v, texts, path + (i,)) for i, v in enumerate(doc)]
    return texts.get(json.dumps(list(path)), doc)


def translate_nested(docs: DataFrame, translate: Translator) -> DataFrame:
    """``docs`` (``id``, ``language``, ``json``) with ``translated_json``: every string
    leaf translated, values under ``key`` and ``link`` kept, structure unchanged.

    Leaves are listed on the executors, distinct texts translated once, and
    each document rebuilt from its own leaves (one document per group).
    """
    def leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i, lang, text in zip(frame["id"], frame["language"], frame["json"]):
                try:
                    doc = json.loads(text) if text is not None else None
                except ValueError:
                    continue
                for path, leaf in _leaves(doc):
                    rows.append((i, lang, json.dumps(list(path)), leaf))
            yield pd.DataFrame(rows, columns=["id", "language", "path", "text"])

    parts = docs.select("id", "language", "json").mapInPandas(
        leaves, "id string, language string, path string, text string")
    done = translate_fields(parts, translate)
    per_doc = done.groupBy("id", "language").agg(
        F.map_from_entries(F.collect_list(F.struct("path", "translated"))).alias("texts"))
    joined = docs.join(per_doc, ["id", "language"], "left")

    def rebuild(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, texts in zip(frame["json"], frame["texts"]):
                try:
                    doc = json.loads(text) if text is not None else None
                except ValueError:
                    out.append(text)
                    continue
                mapping = dict(texts) if texts is not None else {}
                out.append(json.dumps(_replace(doc, mapping), ensure_ascii=False))
            yield frame.drop(columns=["texts"]).assign(translated_json=out)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return joined.mapInPandas(rebuild, schema + ", translated_json string")


def translation_backfill(records: DataFrame, languages: DataFrame, stored: DataFrame,
                         translate: Translator, table: str) -> DataFrame:
    """New translation rows ``(record_id, languages_code, field, text, failed)`` for
    every missing (record, language), appended to the stored rows.

    Plain text fields go through the translator; list fields go through the
    nested-JSON walker, so their strings are translated one by one.
    """
    missing = find_missing_translations(records, languages)
    fields = missing.select("id", "language",
                            F.explode(translatable_fields("base", table)).alias("_f")) \
        .select("id", "language", "_f.field", "_f.text", "_f.is_list")
    plain = translate_fields(fields.where(~F.col("is_list")), translate).select(
        "id", "language", "field", "translated", "failed")
    lists = fields.where(F.col("is_list")).select(
        F.concat_ws("\u0000", "id", "field").alias("_key"), "id", "language", "field",
        F.col("text").alias("json"))
    nested = translate_nested(lists.select(F.col("_key").alias("id"), "language", "json",
                                           F.col("id").alias("_rid"), "field"), translate) \
        .select(F.col("_rid").alias("id"), "language", "field",
                F.col("translated_json").alias("translated"), F.lit(False).alias("failed"))
    rows = plain.unionByName(nested).select(
        F.col("id").alias("record_id"), F.col("language").alias("languages_code"), "field",
        F.col("translated").alias("text"), "failed")
    return insert_missing(stored.select(*rows.columns), rows,
                          ["record_id", "languages_code", "field"])


# --- donations ---------------------------------------------------------------------

DONATION_ACCOUNT = 40400


def account_balances(ledgers: DataFrame, account: int = DONATION_ACCOUNT) -> DataFrame:
    """Per ledger (``organisation``, ``year``, ``accountBalances``): the balance in
    cents of the first entry for ``account``, rounded half-even, or a
    ``reject_reason`` when the account or a numeric balance is missing."""
    entry = F.get(F.filter(F.coalesce(F.col("accountBalances"), F.array()),
                           lambda b: b["account"] == account), 0)
    balance = entry["balance"].cast("string")
    numeric = balance.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    return ledgers.select(
        "organisation", "year",
        F.when(numeric, F.bround(balance.cast("decimal(38,6)"), 0).cast("long")).alias("cents"),
        F.when(entry.isNull(), F.lit("account not found"))
        .when(~F.coalesce(numeric, F.lit(False)), F.lit("balance missing or not numeric"))
        .alias("reject_reason"))


def donation_totals(ledgers: DataFrame, stored: DataFrame,
                    account: int = DONATION_ACCOUNT) -> tuple[DataFrame, DataFrame]:
    """``(next_state, rejects)``: whole euros (half-even) per organisation and year,
    summed over its ledgers, overwriting stored totals."""
    balances = account_balances(ledgers, account)
    ok = balances.where(F.col("reject_reason").isNull())
    totals = ok.groupBy("organisation", "year").agg(F.sum("cents").alias("cents")).select(
        "organisation", "year",
        F.bround(F.col("cents").cast("decimal(38,2)") / 100, 0).cast("long").alias("euros"))
    return upsert_overwrite(stored.select(*totals.columns), totals, ["organisation", "year"]), \
        balances.where(F.col("reject_reason").isNotNull())
