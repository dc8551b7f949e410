"""Send a table to an external receiver in fixed-size batches, with retries.

Each Spark task cuts its partition into batches of at most ``size`` rows and
hands every batch, as a pandas frame, to the caller's ``send`` function. A
batch is tried up to ``attempts`` times: after a temporary failure (status
503, or an exception raised by ``send``) the task waits ``backoff ** attempt``
seconds and tries again; any other non-success status fails the batch at
once. The result is one receipt row per batch, to be written out once.

``send`` must be idempotent (an upsert keyed on the table's natural key),
because Spark re-runs a task whose executor was lost, and that task sends its
batches again. Nothing passes through the driver: the table is sent from the
executors, partition by partition.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECEIPT_SCHEMA = ("partition int, batch int, rows long, attempts int, status string, "
                  "code int, error string")
OK_CODES = (200, 201, 204)
TEMPORARY_CODES = (503,)


def _send_with_retries(send: Callable[[pd.DataFrame], int], batch: pd.DataFrame, attempts: int,
                       backoff: float) -> tuple[int, str, int | None, str | None]:
    """(attempts used, status, last code, last error) for one batch."""
    code, error = None, None
    for attempt in range(1, attempts + 1):
        try:
            code, error = int(send(batch)), None
        except Exception as exc:  # the receiver's own failures count as temporary
            code, error = None, f"{type(exc).__name__}: {exc}"
        if code in OK_CODES:
            return attempt, "sent", code, None
        if code is not None and code not in TEMPORARY_CODES:
            return attempt, "failed", code, f"status {code}"
        if attempt < attempts and backoff > 0:
            time.sleep(backoff ** attempt)
    return attempts, "failed", code, error or f"status {code}"


def deliver_batches(df: DataFrame, send: Callable[[pd.DataFrame], int], size: int = 1000,
                    attempts: int = 3, backoff: float = 2.0) -> DataFrame:
    """Receipts ``(partition, batch, rows, attempts, status, code, error)`` of sending ``df``.

    The receipts are lazy: sending happens when they are written or counted,
    so write them exactly once (e.g. to a table) rather than reusing them.
    """
    if size < 1 or attempts < 1:
        raise ValueError("size and attempts must be positive")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        receipts, pending, n = [], [], 0

        def flush():
            nonlocal pending, n
            if not pending:
                return
            batch = pd.concat(pending, ignore_index=True)
            used, status, code, error = _send_with_retries(send, batch, attempts, backoff)
            receipts.append((part, len(receipts), len(batch), used, status, code, error))
            pending, n = [], 0

        for frame in frames:
            start = 0
            while start < len(frame):
                take = min(size - n, len(frame) - start)
                pending.append(frame.iloc[start:start + take])
                n += take
                start += take
                if n == size:
                    flush()
        flush()
        yield pd.DataFrame(receipts, columns=["partition", "batch", "rows", "attempts", "status",
                                              "code", "error"]).astype(
            {"partition": "int32", "batch": "int32", "rows": "int64", "attempts": "int32",
             "code": "Int32"})

    return df.mapInPandas(run, RECEIPT_SCHEMA)
