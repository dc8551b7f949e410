"""Lexical search, SimHash components and whitening against plain versions, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from terrastat.llm import lexical_search, simhash, whitening

DOCS = "doc_id long, text string, score long, rank string"
WORDS = [f"{a}{b}" for a in "kmrst" for b in ("an", "el", "ivo", "ür")]


def made_up_texts(seed, count):
    draw = random.Random(seed)
    weights = [1 / (n + 1) for n in range(len(WORDS))]
    return [" ".join(draw.choices(WORDS, weights, k=draw.randint(1, 60))) for _ in range(count)]


ODD_TEXTS = [None, "", " \n\t ", "...", "Kan KAN kan-kan", "kan kan kan kan", "ÜR ür", "\x85kan el", "9z " * 5000]


def expected_ranking(docs, queries, top):
    """The definition of the score, document by document."""
    split = lambda text: [x.translate({n: n + 32 for n in range(65, 91)}) for x in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    counts = [(doc_id, held, sum(held.values())) for doc_id, held in counts if held]
    n, total = len(counts), sum(x[2] for x in counts)
    found = []
    for item_id, text in queries:
        ranked = []
        for doc_id, held, length in counts:
            score = 0
            for term in split(text):
                df = sum(term in other for _, other, _ in counts)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * (25 + 75 * length * n // total)))
            if score > 0:
                ranked.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("shard", [7, 100_000])
def test_ranking_matches_its_definition(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "STEP", 2)
    texts = made_up_texts(1, 150) + ODD_TEXTS
    texts += texts[:20]  # ties
    docs = [(len(texts) - n, text) for n, text in enumerate(texts)]
    queries = [(1, "kan Kan tür"), (2, None), (3, ""), (4, "unknown words"), (5, " ".join(WORDS)), (6, "9z ür"), (7, "kan")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], DOCS).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    if shard == 7:  # shards of a few documents inside one task
        rows = lexical_search.read_queries(queries)
        import pyarrow as pa
        monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
        batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in docs], "text": [t for _, t in docs]})
        parts = list(lexical_search.shards([batch], rows.vocabulary))
        assert len(parts) > 20 and sum(len(x.doc_ids) for x in parts) == len(docs) - 4
    got = sorted(tuple(r) for r in lexical_search.search(frame, asked, 5).collect())
    assert got == expected_ranking(docs, queries, 5)


def test_search_stops_before_the_end_of_the_lists():
    """One document holds all rare terms, so few of the others are looked up."""
    size = 5000
    docs = np.arange(size)
    impacts = np.sort(np.random.default_rng(0).integers(1, 1000, size))[::-1].copy()
    impacts[:3] = 10_000
    entry = lexical_search.ImpactList(impacts, docs, docs, docs)
    found, scores, looked_up = lexical_search.best_positions([entry, entry], [1, 2], docs, 3)
    assert found.tolist() == [0, 1, 2] and scores.tolist() == [30_000] * 3
    assert looked_up < 100


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "kan", 1, "x")], DOCS), spark.createDataFrame([(1, "kan")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [x.translate({n: n + 32 for n in range(65, 91)}) for x in words]
    runs = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest id that each id reaches, by comparing all pairs."""
    own = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a, one in prints.items():
            for b, two in prints.items():
                if own[b] < own[a] and (one ^ two).bit_count() <= 2:
                    own[a], changed = own[b], True
    return own


def test_fingerprints_match_their_definition():
    for text in [*ODD_TEXTS, *made_up_texts(3, 50), "one", "One two", "a b c"]:
        assert simhash.fingerprint(text.encode() if text else None) == expected_fingerprint(text)


@pytest.mark.parametrize("crowd", [2, 64])
def test_components_match_all_pairs(spark, crowd):
    texts = [*ODD_TEXTS, *made_up_texts(5, 60)]
    base = made_up_texts(6, 1)[0] + " " + " ".join(made_up_texts(7, 6))
    texts += [base.replace(WORDS[n], WORDS[n] + "x", 1) for n in range(8)] + [base] * 4
    docs = [(n * 7 % 101, text) for n, text in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], DOCS)
    got = {r.doc_id: r for r in simhash.simhash_components(frame, crowd=crowd).collect()}
    prints = {doc_id: expected_fingerprint(text) for doc_id, text in docs}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{x:016x}" for i, x in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == components(prints)


@pytest.mark.parametrize("crowd", [3, 64])
def test_links_connect_all_close_fingerprints(spark, crowd):
    """Made-up fingerprints with crowded values, chains and bits that are never set."""
    draw, prints = random.Random(2), set()
    for _ in range(12):
        centre = draw.getrandbits(64) & ~0xFF00
        for _ in range(25):
            centre ^= 1 << draw.randrange(64) if draw.random() < 0.7 else draw.getrandbits(64) & 0xFFFFFF
            prints.add(centre)
    signed = {x - (1 << 64) if x >> 63 else x: x for x in prints}
    texts = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = simhash.find_links(texts, crowd=crowd).collect()
    assert all((signed[r.text_id] ^ signed[r.root]).bit_count() <= 2 for r in links)
    found = {r.text_id: r.class_id for r in simhash.classes(
        spark.createDataFrame(links, "text_id long, root long")).collect()}
    assert {x: found.get(x, x) for x in signed} == components(signed)


def test_simhash_of_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c d", 1, "x")] * 3 + [(None, "a b c d", 1, "x"), (None, "alone here", 1, "x")], DOCS)
    assert sorted(str(r.component_id) for r in simhash.simhash_components(docs).collect()) == ["4", "4", "4", "4", "None"]
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_whitening_matches_a_local_one(spark):
    draw = np.random.default_rng(1)
    points = (draw.normal(size=(700, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0] * 5 + [float("inf")], [1.0]]
    rows = [(n, p.tolist(), 1) for n, p in enumerate(points)] + [(1000 + n, x, 1) for n, x in enumerate(odd)]
    frame = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<float>, n int").repartition(5)
    got = whitening.whiten(frame, 4).toPandas()
    x = np.floor(64 * np.vstack([points, points[:1]]).astype(np.float64)).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(got) == n * 4 and (got.n == n).all() and got.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    whitened = (x - x.mean(0)) @ vectors / np.sqrt(values)
    deviation = ((n * x - x.sum(0)) ** 2).sum(1)
    first = got.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(first.whitened.to_numpy().reshape(-1, 4)), np.abs(whitened[:700, :4]), atol=1e-7)
    assert (first.deviation.to_numpy().reshape(-1, 4) == deviation[:700, None]).all()
    assert np.allclose(first.explained.to_numpy().reshape(-1, 4), values[:4] / values.sum())


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert sorted(abs(r.whitened) for r in whitening.whiten(line).collect()) == pytest.approx([1, 1])
