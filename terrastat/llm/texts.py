"""Small text helpers that tasks share: words as bytes and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text handled at once inside a task.
SLICE_BYTES = 8 << 20


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 texts of an Arrow string column; ``bytes.split()`` then parts words at exactly
    the space and the control characters 9 to 13, and ``bytes.lower()`` lowers only A to Z."""
    return column.cast(pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text or a single row."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size + 64
        if start < batch.num_rows:
            yield batch.slice(start)


def spread(key: Column | str, salt: int = 0) -> Column:
    """A number from 0 to 1 that depends on the key alone, so reruns agree."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def fold(text: Column, modulus: int) -> Column:
    """crc32 of a number written as text, modulo ``modulus``: the fold a row belongs to."""
    return F.pmod(F.crc32(text.cast("string")), F.lit(modulus))
