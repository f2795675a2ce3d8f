"""Appending metric rows to an external warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a warehouse table from the executors, in batched inserts.

    Values travel as typed parameters, so names such as ``O'Fallon`` need no
    quoting.  Appends are at-least-once: tables carry the batch time, and a
    replayed batch is removed on read by keeping one copy per batch.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.mode("append").jdbc(url, table, properties=props)
