"""Language identification with a string kernel, learned from labelled documents.

The blended-spectrum presence kernel of two texts counts the character n-grams (n = 1 to 3, of
letters and word gaps) that both contain, whatever their number, over the geometric mean of the
texts' own counts. Some training texts serve as Nyström landmarks, which turns the kernel into a
short vector per text. One kernel ridge regression per language, against all others, reads that
vector. A batch of texts is scored with two matrix products.

The scores only tell the known languages apart. Whether a text is in one of them at all shows in how
many of its runs of three characters are usual there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.texts import slices, spread

UNDETERMINED = "und"


@dataclass(frozen=True)
class KernelSettings:
    """How the classifier is fitted."""

    #: Labelled documents per language that the model learns from; a sample of this size is
    #: enough, and it bounds the driver's memory.
    texts_per_language: int = 250
    #: Of those, landmarks of the Nyström approximation.
    landmarks_per_language: int = 48
    #: n-grams are hashed to this many bins, a power of two.
    bins: int = 1 << 13
    ridge: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # languages' landmark texts by bin, each row of length 1
    weights: np.ndarray  # from kernel values to one score per language
    bins: int
    usual: np.ndarray  # by language, the bins that a tenth of its landmark texts fill


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for what isn't a letter. The letters from U+20000
    on are ideographs and count as one."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = min(ord(char.lower()[0]), 0x20000)
    return table


def grams(text: str, bins: int) -> list[np.ndarray] | None:
    """Bins of a text's n-grams in their order, by n, or None if it has no letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    one = np.take(_letters(), codes, mode="clip")
    if not one.any():
        return None
    gap = one == 0
    one = np.concatenate(([0], one[~(gap & np.roll(gap, 1))], [0])).astype(np.uint32)
    found = []
    shift = np.uint32(32 - bins.bit_length() + 1)
    mixed = one * np.uint32(2654435761) + np.uint32(97)
    hashed = mixed
    for n in range(3):
        if n:
            hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(2246822519) + mixed[n:]
        found.append((hashed * np.uint32(3266489917)) >> shift)
    return found


def presence(text: str, bins: int) -> np.ndarray | None:
    """Which n-gram bins a text fills, or None if it has no letter."""
    found = grams(text, bins)
    if found is None:
        return None
    filled = np.zeros(bins, np.float32)
    for own in found:
        filled[own] = 1
    return filled


def vectors(texts: list[str | None], bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Presence vectors of length 1 by text, and which texts have a letter."""
    out = np.zeros((len(texts), bins), np.float32)
    known = np.zeros(len(texts), bool)
    for row, text in enumerate(texts):
        filled = presence(text, bins) if text else None
        if filled is not None:
            out[row] = filled / np.sqrt(filled.sum())
            known[row] = True
    return out, known


def training_texts(labelled: DataFrame, settings: KernelSettings) -> DataFrame:
    """Up to ``texts_per_language`` documents of each language, chosen by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(spread("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= settings.texts_per_language))
    ids = chosen.select("doc_id").distinct()
    return (labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
            .join(F.broadcast(ids), "doc_id", "left_semi"))


def fit(labelled: DataFrame, settings: KernelSettings = KernelSettings()) -> LanguageModel | None:
    """Learn from ``doc_id``, ``text`` and ``lang``; None if no row has both text and language."""
    rows = sorted(training_texts(labelled, settings).collect(), key=lambda r: (r.doc_id, r.text))
    features, known = vectors([row.text for row in rows], settings.bins)
    names = np.array([row.lang for row in rows])[known]
    features = features[known]
    if not len(names):
        return None
    languages = sorted({str(x) for x in names})
    picked = np.concatenate([np.flatnonzero(names == x)[:settings.landmarks_per_language]
                             for x in languages])
    landmarks = features[picked]
    values, basis = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    to_nystrom = basis[:, keep] / np.sqrt(values[keep])
    mapped = (features @ landmarks.T) @ to_nystrom
    target = (names[:, None] == np.array(languages)[None, :]).astype(np.float64)
    balance = 1 / np.sqrt(target.sum(0) @ target.T)  # each language weighs the same
    left = mapped * balance[:, None]
    solved = np.linalg.solve(left.T @ left + settings.ridge * np.eye(left.shape[1]),
                             left.T @ (target * balance[:, None]))
    usual = np.stack([(landmarks[names[picked] == x] > 0).mean(0) >= 0.1 for x in languages])
    return LanguageModel(languages, landmarks, (to_nystrom @ solved).astype(np.float32),
                         settings.bins, usual)


def predict(texts: list[str | None], model: LanguageModel | None) -> tuple[list[str], list[float]]:
    """The best language and its share of the positive scores, by text."""
    if model is None:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    features, known = vectors(texts, model.bins)
    scores = np.clip((features @ model.landmarks.T) @ model.weights, 1e-6, 1)
    best = scores.argmax(1)
    share = scores[np.arange(len(best)), best] / scores.sum(1)
    return ([model.languages[x] if k else UNDETERMINED for x, k in zip(best, known, strict=True)],
            np.where(known, share, 0).astype(float).tolist())


def familiarity(text: str | None, language: str, model: LanguageModel | None) -> float:
    """Share of a text's runs of three characters that are usual in the language."""
    found = grams(text, model.bins) if text and model and language in model.languages else None
    return float(model.usual[model.languages.index(language)][found[2]].mean()) if found else 0.0


def _blocks(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _identify(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for whole in slices(batches):
        for batch in _blocks(whole):
            names, scores = predict(batch.column("text").to_pylist(), model.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) per document, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0. Repeated rows get equal
    answers; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_identify, model=shared), "doc_id long, lang_pred string, score double")


def _determined(batches: Iterator[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for whole in slices(batches):
        for batch in _blocks(whole):
            texts = batch.column("text").to_pylist()
            names, _ = predict(texts, model.value)
            yield batch.filter(pa.array([name != UNDETERMINED and familiarity(text, name, model.value) >= least
                                         for text, name in zip(texts, names, strict=True)], pa.bool_()))


def keep_determined(docs: DataFrame, model: LanguageModel | None, least: float = 0.65) -> DataFrame:
    """The documents, with all columns, that are in a language of the model: at least this share of
    their runs of three characters is usual in the best one. The share doesn't depend on the number of languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_determined, model=shared, least=least), docs.schema)
