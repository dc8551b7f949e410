"""Conversations as training text, checked by parsing what was written.

A turn is written as ``### role:``, its text and ``</turn>``, each on lines of its own. Each stretch of turns is
first written as it is and read back with a deterministic parser. Where the turns read differ from
the source, the control strings inside the texts get one more backslash, and the stretch is written
again, until both are identical. Reading takes that backslash away.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, CLOSE = "### ", "\n</turn>\n"
#: What only the template may write without a backslash before it.
CONTROL = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(###|</turn>)")
#: A header and an end mark of the template: they fill a line.
_HEADER = re.compile(r"### ((?:[^:\n%]|%[0-9A-F]{2})*):\n")
_END = re.compile(r"\n</turn>\n")

#: Turns written and parsed at once; longer conversations take several rows.
TURNS, CHARACTERS = 256, 1 << 20

FORMATTED = """conv_id long, part long, formatted string,
    loss array<struct<start: long, length: long>>"""
Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role_name(role: str) -> str:
    return re.sub("[%:\r\n#<]", lambda m: f"%{ord(m[0]):02X}", role)


def _role_of(name: str) -> str:
    return re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), name)


def parse(written: str) -> list[tuple[str, int, int]] | None:
    """Role, start and end of each turn's text; None if the text doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(written):
        header = _HEADER.match(written, at)
        end = _END.search(written, header.end()) if header else None
        if not end:
            return None
        turns.append((_role_of(header[1]), header.end(), end.start()))
        at = end.end()
    return turns


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The text of these turns, and where the assistant's words stand in it.

    Texts are escaped only if the parser would otherwise not return them unchanged.
    """
    texts = [text for _, text in turns]
    while True:
        written = "".join(f"{OPEN}{_role_name(role)}:\n{text}{CLOSE}"
                          for (role, _), text in zip(turns, texts, strict=True))
        found = parse(written)
        if found and [(role, unescape(written[a:b])) for role, a, b in found] == turns:
            return written, [(a, b - a) for role, a, b in found if role == "assistant"]
        escaped = [escape(text) for _, text in turns]
        if escaped == texts:
            raise ValueError(f"turns can't be written reversibly: {turns[:1]!r}")
        texts = escaped


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
    done: list[dict] = []
    held: list[Turn] = []
    current, part, size, waiting = None, 0, 0, 0

    def close() -> None:
        nonlocal part, size, waiting
        if held:
            text, loss = render(held)
            done.append({"conv_id": current, "part": part, "formatted": text,
                         "loss": [{"start": a, "length": n} for a, n in loss]})
            waiting += len(text)
            part, size = part + 1, 0
            held.clear()

    for conversation, _, role, text in _rows(batches):
        if conversation != current:
            close()
            current, part = conversation, 0
        held.append((role or "", text or ""))
        size += len(text or "")
        if len(held) >= TURNS or size >= CHARACTERS:
            close()
        if waiting >= 8 * CHARACTERS:
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
            waiting = 0
    close()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rows of training text with the spans under the loss mask, each conversation in turn order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null
    text or role counts as empty, and repeated rows are repeated turns; rows of one turn number
    follow each other by role and text. The ``part``s of a conversation, joined in order, are its
    text. Each task streams sorted rows, so the longest conversation needs no more memory.
    """
    return (turns.select("conv_id", "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_format, FORMATTED))


DIGESTS = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
    loss_sha256 string, formatted_chars long"""


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    current, every, loss = None, None, None
    for conversation, _, written, spans in _rows(batches):
        if conversation != current or not rows:
            if len(rows) >= 10_000:
                rows[-1] |= {"turns_sha256": every.hexdigest(), "loss_sha256": loss.hexdigest()}
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
            elif rows:
                rows[-1] |= {"turns_sha256": every.hexdigest(), "loss_sha256": loss.hexdigest()}
            current, every, loss = conversation, hashlib.sha256(), hashlib.sha256()
            rows.append({"conv_id": conversation, "n_turns": 0, "turns_sha256": "", "loss_chars": 0,
                         "loss_sha256": "", "formatted_chars": 0})
        row = rows[-1]
        for role, start, end in parse(written):
            every.update(f"{role}\n{unescape(written[start:end])}\n".encode())
            row["n_turns"] += 1
        for span in spans:
            text = unescape(written[span["start"]:span["start"] + span["length"]])
            loss.update(text.encode())
            row["loss_chars"] += len(text)
        row["formatted_chars"] += len(written)
    if rows:
        rows[-1] |= {"turns_sha256": every.hexdigest(), "loss_sha256": loss.hexdigest()}
        yield pa.RecordBatch.from_pylist(rows)


def conversation_digests(formatted: DataFrame, in_order: bool = False) -> DataFrame:
    """What a reader of the training text finds: turns, loss mask and their digests.

    ``in_order`` says that the rows come straight from ``format_conversations``, or from one file
    per task of it, so that the parts of a conversation already follow each other and needn't be
    shuffled again.
    """
    parts = formatted.select("conv_id", "part", "formatted", "loss")
    if not in_order:
        parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(_digest, DIGESTS)
