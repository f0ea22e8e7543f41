"""Intermediate tables of the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import session
from ledgerlens.sources.storage import remove_scratch

_blocks: list[list[str]] = []


@contextmanager
def discarding(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that `stored` writes inside the block when it ends.

    For a block that also writes its result: nothing may read these tables afterwards.
    """
    _blocks.append([])
    try:
        yield
    finally:
        for path in _blocks.pop():
            remove_scratch(spark, path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written to a fresh shared folder and read back.

    A lost executor then costs no more than the tasks after this point. The planner also
    knows the size of what it reads, so it broadcasts a side of a join only if that is small.
    """
    spark = frame.sparkSession
    path = session.run_folder(spark, name)
    if _blocks:
        _blocks[-1].append(path)
    frame.write.parquet(path)
    return spark.read.parquet(path)
