"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

#: Settings under which tables are written.  Shuffle files leave the disk when a query
#: ends, and a batch of rows goes to Python when it holds a run of text, however many
#: rows that takes: a Python process keeps several times its largest batch.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 << 18),
}


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Keep what queries in the block hold in memory and leave on disk small."""
    before = {key: spark.conf.get(key, None) for key in _WRITING}
    for key, value in _WRITING.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor repeats no earlier work, and the planner knows the table's size.  What was
    shuffled to make the table leaves the disk at once.  Rows may hold megabytes, and
    whole pages stand in memory: a page ends as soon as it is full, not after 100 rows.
    """
    path = work_dir(df.sparkSession, name)
    with writing(df.sparkSession):
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A table of keys with no more rows is sent to all tasks (about 16 MB a million).
SENT_ROWS = 2_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a written table of keys if counting shows that it is small.

    The large side of the join then stays in place; a longer table is joined by
    shuffling both sides.
    """
    return F.broadcast(keys) if keys.count() <= SENT_ROWS else keys
