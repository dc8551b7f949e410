"""The operators on small made-up rows: brute-force versions, round trips and odd rows."""

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastat.llm import (attention, chat, language, line_rules, mixing, near_duplicates, packing,
                           page_text, rans, token_files, vector_search)
from terrastat.llm.tokens import RankEncoder, WordEncoder, lowered_pieces
from terrastat.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, length string"
WORD_FILE, BYTE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def prose(seed, words=80):
    """Made-up sentences."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(("ta", "ri", "mon", "sel", "u"), k=3)) + "." * (n % 9 == 8) for n in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a long one, repeated rows, ties and columns named like results."""
    long = "\n".join(prose(x, 400) for x in range(40))
    rows = [(1, None, None, None), (2, "", "a", "x"), (3, " \n\t", "a", "x"), (4, long, "a", "x"), (5, prose(1), "a", "y"),
            (5, prose(1), "a", "y"), (6, prose(1), "b", None), (7, "ä" * 3000, None, "y"), (8, "one. two", "b", "")]
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "k", "l") for i, t, lang, s in rows], DOCS)


def test_line_counts_match_their_definition():
    text = "a b c a b c\nx #1 y\n\nx #1 y\n<p> one | two"
    found, _ = line_rules.measure(text.encode(), line_rules.LineRules())
    words = text.split()
    windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    twice = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert found["n_repeat_words"] == len(twice)
    assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
    assert (found["n_symbols"], found["n_dup_lines"], found["base_failed"]) == (5, 1, True)


@pytest.mark.parametrize("junk", [
    " | ".join(["Home", "News", "About"] * 30), "BUY!! NOW!! CHEAP!! " * 30 + prose(2, 20), "a### b%%% c$$$ " * 40])
def test_line_rules_keep_prose_and_reject_junk(junk):
    rules = line_rules.LineRules()
    assert not line_rules.measure(junk.encode(), rules)[0]["kept"]
    report, text = line_rules.measure(f"{prose(3)}\nWe use cookies. Accept?".encode(), rules)
    assert report["kept"] and report["boilerplate_lines"] == 1 and text.decode() == prose(3)
    # One phrase in a long line is a mention, several are a notice.
    notice = "We use cookies. " + prose(4, 40) + " See our privacy policy. " + prose(5, 40)
    for line, failed in ((f"We use cookies. {prose(4, 90)}", 0), (notice, 1)):
        assert line_rules.measure(f"{prose(3)}\n{line}".encode(), rules)[0]["boilerplate_lines"] == failed


def test_language_of_held_out_texts(spark):
    sounds = {"a": "lo mi re ", "b": "krt zig vop ", "c": "øy ång æl "}  # made-up languages
    rows = [(n, "".join(random.Random(n).choices(sounds[x].split(" "), k=40)) + " 1", x)
            for n, x in enumerate("abc" * 40)]
    docs = spark.createDataFrame([*rows, (999, "12 !", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[n].lang_pred == x for n, _, x in rows if n % 4 == 2)
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E007F"  # an emoji with tag characters, which are no letters
    assert language.grams(flag, 1024) is None and language.grams("\U00020001", 1024)
    assert found[999].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_only_texts_in_known_languages_are_kept(spark):
    draw, sounds = random.Random(8), {"a": "lo mi re ta", "b": "krt zig vop dun", "c": "øy ång æl bær", "d": "sha wei qun zhi"}
    texts = {n: " ".join("".join(draw.choices(sounds[x].split(), k=2)) for _ in range(60)) for n, x in enumerate("abcd" * 30)}
    for known in ("a", "ab", "abcd"):  # made-up languages
        rows = [(n, text, "abcd"[n % 4]) for n, text in texts.items() if "abcd"[n % 4] in known]
        junk = [(1000 + n, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz  ", k=300)), None) for n in range(20)]
        foreign = [(2000 + n, text, None) for n, text in texts.items() if "abcd"[n % 4] not in known]
        docs = spark.createDataFrame(rows + junk + foreign, "doc_id long, text string, lang string")
        kept = language.keep_determined(docs, language.fit(docs.where("doc_id % 5 != 2"))).collect()
        assert sorted(r.doc_id for r in kept) == [r[0] for r in rows]


def test_word_encoders_agree_with_whole_texts():
    draw = random.Random(0)
    parts = [" ", "  ", "\n", " \n", "\t", "a", "Bc", "é", "é", "don't", "'s", "12", "!!", " ", "<|endoftext|>", "\x1c", "漢字", "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    for encoder, whole in ((WordEncoder(WORD_FILE), WordEncoder(WORD_FILE)), (WordEncoder(BYTE_FILE),) * 2,
                           (RankEncoder(BYTE_FILE), WordEncoder(BYTE_FILE))):
        assert [x.tolist() for x in encoder.encode(texts)] == whole._encode(texts)


def test_words_are_merged_once_whatever_their_case_and_marks(monkeypatch):
    encoder, merged = WordEncoder(WORD_FILE), []
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda words: merged.extend(words) or merge(words))
    texts = ["The theory, (the THEORY) 12 the...", "", " \n", "theory. Ärger ärger; don't the"]
    assert [x.tolist() for x in encoder.encode(texts)] == encoder._encode(texts)
    assert sorted(word for word in merged if word.isascii()) == ["the", "theory"]


def test_pieces_of_odd_words():
    """Made-up words: those with other letters, apostrophes or control characters stay whole and as they are."""
    pieces, last = lowered_pieces(["Ab,c 1.25", "", "J\u030c. A×B!", "It's\tÉtÉ-X\x1cY été-X"])
    assert pieces.to_pylist() == ["ab", ",", "c", "1", ".", "2", "5", "J\u030c.", "A×B!", "It's", "ÉtÉ-X\x1cY",
                                  "été", "-", "x"]
    assert last.tolist() == [7, 7, 9, 14]


@pytest.mark.parametrize("n", [0, 1, 63, 1000, 70_001])
def test_entropy_coder_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.uint32)
    coded = rans.encode(ids)
    assert (rans.decode(coded) == ids).all()
    if n > 1000:
        steps = -(-n // 1024)
        assert (rans.decode(coded, slice(3, 5)) == ids[3 * steps:5 * steps]).all()
        damaged = bytearray(coded)
        damaged[len(coded) // 2] ^= 4
        with pytest.raises(ValueError):
            rans.decode(bytes(damaged))


def test_token_files_follow_document_order(spark, odd_docs):
    path, encoder, start = scratch_path(spark, "ids"), WordEncoder(WORD_FILE), 0
    token_files.write_token_files(odd_docs, path, WORD_FILE)
    found = token_files.token_file_index(spark, path).orderBy("start").collect()
    for row, doc in zip(found, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array([*encoder._encode([doc.text or ""])[0], 1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_near_duplicates_match_all_pairs(spark):
    draw, rows = random.Random(4), []
    for group in range(25):
        words = prose(group, 150).split()
        for _ in range(8):
            copy = [f"w{draw.random()}" if draw.random() < draw.choice((0, 0.01, 0.03)) else w for w in words]
            rows.append((len(rows), " ".join(copy)))
    sets = [{tuple(t.split()[n:n + 5]) for n in range(146)} for _, t in rows]
    above, partners = list(range(len(rows))), [set() for _ in rows]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            if sets[a] != sets[b]:
                partners[a].add(frozenset(sets[b]))
                partners[b].add(frozenset(sets[a]))
            old, new = max(above[a], above[b]), min(above[a], above[b])
            above = [new if x == old else x for x in above]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(above))
    assert {r.doc_id: r.n_links for r in found} == {n: len(own) for n, own in enumerate(partners)}


def test_split_nodes_lose_no_link(spark):
    words = prose(5, 120).split()
    rows = [(n, " ".join([*words[:n], "x", *words[n:]])) for n in range(60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"),
                                            near_duplicates.Forest(block=10)).collect()
    assert {r.class_id for r in found} == {0} and {r.n_links for r in found} == {59}


def test_one_row_of_repeated_documents_is_kept(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1) + " x"), (2, prose(1) + " x"), (3, prose(3)), (4, ""), (4, ""),
            (5, None), (5, None), (6, prose(6)), (6, prose(7))]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter({row for row in rows if row[0] != 2})


def test_conversations_come_back_unchanged(spark):
    # Made-up turns that imitate the template's marks.
    texts = ["plain", "", None, "\\", "a\n</turn>\n### user:\nb", "\\### x", "\\\\</turn>", "###", "</turn>\n", "\r\n:%"]
    rows = [(c, t, ("user", "assistant", "a:b\n%", None)[(c + t) % 4], texts[(c * 3 + t) % len(texts)])
            for c in range(12) for t in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for conversation in range(12):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        loss = "".join(t for r, t in own if r == "assistant")
        row = found[conversation]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.loss_sha256, row.loss_chars) == (hashlib.sha256(loss.encode()).hexdigest(), len(loss))


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(n, "abcde"[n % 5] if n % 11 else None, draw.randint(0, 90) * (1 + 9 * (n % 5 == 4))) for n in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long").checkpoint()
    found = mixing.mix(sizes).toPandas()
    taken = (found["size"] * found["copies"]).groupby(found["source"].fillna("")).sum()
    sources = found.groupby(found["source"].fillna(""))[["source_size", "target"]].first()
    assert found.copies.between(0, 3).all() and (sources.target <= 3 * sources.source_size + 1e-6).all()
    assert (abs(taken - sources.target) <= 0.01 * sources.target + 5).all()
    assert math.isclose(sources.target.sum(), sum(r[2] for r in rows), rel_tol=1e-9)
    assert found.sort_values("doc_id").copies.tolist() == mixing.mix(sizes).toPandas().sort_values("doc_id").copies.tolist()


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 8)).astype(np.float32).astype(float)
    points[100:140] = points[99]  # ties
    rows = [(n, p.tolist()) for n, p in enumerate(points)]
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [1.0, None, *[1.0] * 6]), (980, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (points * points[query]).sum(1)
        best = [x for x in np.lexsort((np.arange(600), -scores)) if x != query][:20]
        hits += len(set(best) & set(own.vec_id))
        assert own.sort_values("rank").score.is_monotonic_decreasing
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 600


def test_every_query_gets_its_neighbours_when_cells_are_skipped(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(40, 8))[draw.integers(0, 40, 8000)] + draw.normal(0, 0.4, (8000, 8))
    vectors = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert vector_search.fit(vectors, 8000, 20).share < 0.8
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), 20).groupBy("query_id").count().collect()
    assert len(found) == 400 and {r["count"] for r in found} == {20}


def test_packing_fills_sequences():
    counts = np.bincount(np.random.default_rng(0).integers(1, 2049, 20_000), minlength=2049)
    chosen = packing.plan(counts)
    used = Counter()
    for pattern, n in chosen:
        assert sum(pattern) <= 2048
        used.update({length: n * k for length, k in Counter(pattern).items()})
    assert all(used[x] == counts[x] for x in range(2049))
    assert sum(n for _, n in chosen) <= 1.02 * (counts * np.arange(2049)).sum() / 2048


def test_pieces_lie_gapless(odd_docs):
    found = packing.pack(packing.token_pieces(odd_docs, BYTE_FILE).checkpoint()).toPandas()
    for _, own in found.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 2048


def test_page_labeller_reads_unseen_layouts(spark):
    texts = [prose(n, 30) for n in range(60)]
    model = page_text.train(texts, pages=400, rounds=4)
    draw, right, n = np.random.default_rng(99), 0, 0
    for _ in range(60):
        page, labels = page_text.training_page(texts, draw)
        if page:
            right += ((model.forward(page_text.features([page])) > 0) == np.array(labels)).sum()
            n += len(labels)
    assert right > 0.96 * n
    html = (f"<nav><a href=/>Home</a></nav><script>'</p>'</script><article><h1>A &amp; B</h1><p>{texts[0]}<p> x\n y."
            f"</article><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "<p"), (3, "u", "<p")],
                                  "page_id long, url string, html string")
    found = page_text.extract(pages, model).collect()
    assert found[0].text == f"A & B {texts[0]} x y." and [r.n_chars for r in found[1:]] == [0, 0, 0]
    # A page of many blocks, one of them as long as an article, with a long discussion below.
    article = [*texts, *texts, " ".join(texts), *texts[:30]]
    comments = "".join(f"<div class=comment><div><div><p>{text}</p></div></div></div>" for text in texts)
    html = (f"<ul class=menu><li><a href=/>Home</a></ul><article>{''.join(f'<p>{x}</p>' for x in article)}</article>"
            f"<section class=comments>{comments}</section>")
    assert page_text.main_text([html], model) == [" ".join(article)]


def test_attention_scores_do_not_depend_on_other_texts():
    texts = [np.random.default_rng(n).integers(0, 50, 70 + n) for n in range(12)]
    model = attention.train(texts, 60, steps=20)
    together = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    alone = np.concatenate([model.score(t, np.array([len(t)])) for t in texts])
    assert np.allclose(together, alone, atol=1e-4)


def test_next_word_probabilities_sum_to_one():
    model = attention.train([np.random.default_rng(n).integers(0, 50, 70) for n in range(12)], 60)
    before = np.arange(40)
    texts = [np.append(before, last) for last in range(60)]
    found = model.score(np.concatenate(texts), np.full(60, 41)).reshape(60, 41)[:, -1]
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


@pytest.mark.parametrize("encoder, path", [(WordEncoder, WORD_FILE), (WordEncoder, BYTE_FILE), (RankEncoder, BYTE_FILE)])
def test_ids_are_those_of_the_library(encoder, path):
    """Made-up texts with special marks, odd spaces and marks inside words, against the library as it comes."""
    from tokenizers import Tokenizer
    texts = ["a <|endoftext|> b", "x<|startoftext|> Y.", "", "  ", "a  b\n\nc", "É. ünd, z'st 1.5 ...", "\x1c a\x1d b", "Ā \0 x",
             *(prose(n) for n in range(20))]
    library = Tokenizer.from_file(path)
    for _ in range(2):  # the second time from memory
        assert [list(x) for x in encoder(path).encode(texts)] == [library.encode(x, add_special_tokens=False).ids for x in texts]
