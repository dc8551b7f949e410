"""Batched delivery: sizes, retries on temporary errors, failures recorded per batch."""

import pandas as pd

from terrastat.sinks.batches import deliver_batches


class FlakyReceiver:
    """A made-up receiver: 503 on the first try of batches starting with id 0 modulo 40,
    400 for any batch holding id 77, success otherwise."""

    def __init__(self):
        self.tried = set()

    def __call__(self, batch: pd.DataFrame) -> int:
        first = int(batch["id"].iloc[0])
        if 77 in set(batch["id"]):
            return 400
        if first % 40 == 0 and first not in self.tried:
            self.tried.add(first)
            return 503
        return 200


def test_sizes_retries_and_failures(spark):
    df = spark.range(0, 200, numPartitions=2)
    receipts = deliver_batches(df, FlakyReceiver(), size=20, attempts=3, backoff=0).toPandas()
    assert receipts["rows"].sum() == 200
    assert receipts["rows"].max() == 20
    assert len(receipts) == 10
    failed = receipts[receipts["status"] == "failed"]
    assert len(failed) == 1 and failed["code"].iloc[0] == 400 and failed["attempts"].iloc[0] == 1
    sent = receipts[receipts["status"] == "sent"]
    assert set(sent["attempts"]) == {1, 2}


def test_exceptions_are_retried_until_attempts_run_out(spark):
    def broken(batch):
        raise ConnectionError("receiver down")

    receipts = deliver_batches(spark.range(0, 5, numPartitions=1), broken, size=2,
                               attempts=3, backoff=0).toPandas()
    assert list(receipts["rows"]) == [2, 2, 1]
    assert (receipts["status"] == "failed").all() and (receipts["attempts"] == 3).all()
    assert receipts["error"].str.contains("ConnectionError").all()


def test_empty_table_sends_nothing(spark):
    receipts = deliver_batches(spark.range(0, 0), lambda b: 200, size=10).toPandas()
    assert len(receipts) == 0
