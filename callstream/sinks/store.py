"""Key-value hash upserts and relational appends, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame

from callstream.sinks.files import batch_folder_writer


def hash_upsert_writer(hash_name: str, client_factory: Callable[[], Any],
                       field: str = "field", value: str = "value", pipeline_size: int = 1000
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sets ``field -> value`` in a hash.

    Each partition opens one client from ``client_factory`` (for example
    ``lambda: redis.Redis(host, port)``) and sends ``HSET`` commands in
    pipelined groups.  A retried batch writes the same absolute values again,
    so the hash converges to the last value per field.
    """

    def write_partition(rows) -> None:
        client = client_factory()
        try:
            pipe = client.pipeline()
            pending = 0
            for row in rows:
                pipe.hset(hash_name, row[field], row[value])
                pending += 1
                if pending >= pipeline_size:
                    pipe.execute()
                    pending = 0
            if pending:
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(field, value).foreachPartition(write_partition)

    return write


def hash_changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each batch's hash upserts as a
    versioned table; :func:`callstream.sinks.files.latest_per_key` gives the
    hash contents."""
    return batch_folder_writer(path)


def jdbc_append_writer(url: str, table: str, properties: dict[str, str] | None = None,
                       batch_size: int = 1000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that inserts every row into ``table``.

    Rows are inserted in JDBC batches of ``batch_size`` per partition; no key
    or de-duplication is applied, so a retried micro-batch can insert twice.
    Connection settings (URL, user, password, driver) are arguments.
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.option("batchsize", batch_size)
         .jdbc(url, table, mode="append", properties=props))

    return write


def ledger_append_writer(connect: Callable[[], Any], table: str, columns: Sequence[str], job: str,
                         parts: int = 16, ledger: str = "finished_parts", mark: str = "?",
                         rows_per_insert: int = 1000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that inserts every row into ``table`` exactly once.

    ``connect`` opens a DB-API connection.  A micro-batch is dealt into ``parts`` by
    its values, so a part has the same rows when the batch is retried.  Each part is
    one transaction, which also notes the part in the table ``ledger`` (``job,
    batch_id, part``, its primary key); a part that stands there is skipped.  ``job``
    names the checkpoint whose batch numbers are meant, and ``mark`` is the
    parameter mark of the database driver.
    """
    columns = list(columns)
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([mark] * len(columns))})"

    def write(batch: DataFrame, batch_id: int) -> None:
        def write_part(rows) -> None:
            own = (job, batch_id, TaskContext.get().partitionId())
            db = connect()
            try:
                cursor = db.cursor()
                cursor.execute(f"SELECT count(*) FROM {ledger} WHERE job = {mark} "
                               f"AND batch_id = {mark} AND part = {mark}", own)
                if not cursor.fetchone()[0]:
                    while some := [tuple(row) for row in islice(rows, rows_per_insert)]:
                        cursor.executemany(insert, some)
                    cursor.execute(f"INSERT INTO {ledger} VALUES ({mark}, {mark}, {mark})", own)
                    db.commit()
            finally:
                db.close()

        batch.select(*columns).repartition(parts, *columns).foreachPartition(write_part)

    return write
