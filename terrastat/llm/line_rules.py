"""Line-first cleaning: judge each line, remove the failures, then reject hollowed-out documents.

Three rules look at a line by itself:

* punctuation: prose ends in a full stop or the like and isn't mostly marks;
* navigation: menus join short labels with bars, bullets or arrows;
* boilerplate: consent banners, legal footers and script warnings say set phrases.

A document is kept if enough of its words survive. Two checks of the whole text come first: a
minimum of words, and a limit on words inside three-word windows that occur again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame

from terrastat.llm.texts import as_bytes, slices

REPORT = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, punctuation_lines long,
    navigation_lines long, boilerplate_lines long, kept_words long"""

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

#: Phrases of pages rather than of their texts.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "alle rechte vorbehalten", "click here to",
    "cookie policy", "cookie-richtlinie", "enable javascript", "este sitio utiliza cookies",
    "forgot your password", "javascript is disabled", "lorem ipsum", "nous utilisons des cookies",
    "politique de confidentialité", "política de privacidad", "privacy policy",
    "sign up for our newsletter", "subscribe to our newsletter", "terms of service",
    "terms of use", "this site uses cookies", "tous droits réservés", "todos los derechos reservados",
    "use of cookies", "we use cookies", "wir verwenden cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the defaults suit prose in languages that write full stops."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    #: Lines up to this long may go without a closing mark, as headings do.
    heading_words: int = 8
    #: Marks a word may carry on average.
    max_marks_per_word: float = 1.0
    #: Separators a word may come with, beyond which a line is a menu.
    max_separators_per_word: float = 0.25
    #: Share of upper-case letters, beyond which a line of several words shouts.
    max_upper_share: float = 0.7
    #: Words that must survive, as a share of all.
    min_kept_share: float = 0.5
    phrases: tuple[str, ...] = BOILERPLATE
    #: Words of a line for each such phrase; a longer line may mention one.
    phrase_words: int = 60

    @cached_property
    def phrase_bytes(self) -> tuple[bytes, ...]:
        return tuple(phrase.encode() for phrase in self.phrases)


#: Words that only part the entries of a menu.
SEPARATORS = frozenset(x.encode() for x in ("|", "||", "•", "·", "»", "›", ">", ">>", "→", "/", "::"))
#: Marks that end a sentence, in several scripts.
STOPS = tuple(x.encode() for x in ".!?…:;。！？।؟")
#: What may follow the last stop of a line.
CLOSERS = "\"')]”’»*_ ".encode()
MARKS = b"#*$%&|<>^~=+_{}[]\\@"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))


def _count(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def failed_rule(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule that a line breaks: navigation, boilerplate, punctuation or none."""
    n = len(words)
    if not SEPARATORS.isdisjoint(words):
        if sum(word in SEPARATORS for word in words) > rules.max_separators_per_word * n:
            return "navigation"
    low = line.lower()
    phrases = sum(low.count(phrase) for phrase in rules.phrase_bytes if phrase in low)
    if phrases and phrases * rules.phrase_words >= n:
        return "boilerplate"
    marks = _count(line, MARKS) + line.count(b"!!") + line.count(b"??")
    if marks > rules.max_marks_per_word * n:
        return "punctuation"
    if n > rules.heading_words:
        if not (line.rstrip(CLOSERS + SPACE).endswith(STOPS) or any(x in line for x in STOPS)):
            return "punctuation"
        upper = _count(line, UPPER)
        if upper > n and upper > rules.max_upper_share * (upper + _count(line, LOWER)):
            return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(raw: bytes, rules: LineRules) -> tuple[dict, bytes]:
    """The report on one text, and the text without its failed lines."""
    failures: Counter = Counter()
    words: list[bytes] = []
    filled, left, n_left = [], [], 0
    for line in raw.split(b"\n"):
        own = line.split()
        if own:
            words += own
            filled.append(line)
            if rule := failed_rule(line, own, rules):
                failures[rule] += 1
                continue
            n_left += len(own)
        left.append(line)
    packed = b"".join(words)
    repeats = repeated_words(words)
    failed = len(words) < rules.min_words or repeats > rules.max_repeat_share * len(words)
    return {
        "n_words": len(words), "word_chars": len(packed.decode()),
        "n_symbols": _count(packed, SYMBOLS),
        "n_dup_lines": len(filled) - len(set(filled)), "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and n_left >= rules.min_kept_share * len(words),
        "punctuation_lines": failures["punctuation"], "navigation_lines": failures["navigation"],
        "boilerplate_lines": failures["boilerplate"], "kept_words": n_left,
    }, b"\n".join(left)


def _report(batches: Iterator[pa.RecordBatch], rules: LineRules) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [measure(raw or b"", rules)[0] for raw in as_bytes(batch.column("text"))]
        ids = batch.column("doc_id")
        names = list(found[0])
        yield pa.RecordBatch.from_arrays(
            [ids, *(pa.array([row[name] for row in found]) for name in names)],
            names=["doc_id", *names])


def line_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row of counts and the verdict per document.

    A null text counts as empty and fails for want of words. Repeated rows are judged each by
    itself; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_report, rules=rules), REPORT)


def _clean(batches: Iterator[pa.RecordBatch], rules: LineRules) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        judged = [measure(raw or b"", rules) for raw in as_bytes(batch.column("text"))]
        keep = pa.array([report["kept"] for report, _ in judged])
        at = batch.schema.get_field_index("text")
        batch = batch.set_column(at, batch.schema.field(at),
                                 pa.array([text.decode() for _, text in judged], pa.string()))
        if "n_chars" in batch.schema.names:
            at = batch.schema.get_field_index("n_chars")
            sizes = pa.array([len(text.decode()) for _, text in judged]).cast(batch.schema.field(at).type)
            batch = batch.set_column(at, batch.schema.field(at), sizes)
        yield batch.filter(keep)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with all their columns, without the lines that failed.

    ``n_chars``, if there, follows the new text.
    """
    return docs.mapInArrow(partial(_clean, rules=rules), docs.schema)
