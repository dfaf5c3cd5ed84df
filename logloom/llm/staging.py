"""Intermediate tables written to the shared work folder.

A staged table cuts lineage, survives the loss of executors, and has a size the planner knows:
small ones are broadcast by Spark's own threshold, large joins on them can be split at hot keys.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import work_dir


# Files and folders that the open ``scratch`` blocks of this process have staged.
_open: list[list] = []
# Where ``stage`` has written the tables that it returned.
_written: WeakKeyDictionary = WeakKeyDictionary()


@contextmanager
def scratch() -> Iterator[None]:
    """Tables staged inside are deleted at the end, but for those staged with ``keep``.

    Spark deletes the shuffle files of a plan once the driver's memory is cleared of it, which is
    asked for here: they take more disk than the tables.
    """
    _open.append([])
    try:
        yield
    finally:
        for files, path in _open.pop():
            files.delete(path, True)
        gc.collect()
        if session := SparkSession.getActiveSession():
            session._jvm.System.gc()


def stage(df: DataFrame, name: str, keep: bool = False, by: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back. The files go when the application ends, if not before.

    With ``by``, its last column, each value of that column can be read alone.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(jvm_path)
    if len(_open) > keep:
        _open[-1 - keep].append((files, jvm_path))
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = files, jvm_path
    return table


def drop(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` returned before their block ends; others are left alone."""
    for table in tables:
        if table in _written:
            files, path = _written.pop(table)
            files.delete(path, True)


def plain_names(df: DataFrame, *wanted: str) -> tuple:
    """``df`` with column names that clash with nothing, and the new names of the ``wanted`` columns.

    ``toDF(*df.columns)`` gives the names back.
    """
    names = [f"own_{i}" for i in range(len(df.columns))]
    return df.toDF(*names), *[names[df.columns.index(name)] for name in wanted]


def summed(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the array of ``size`` numbers that ``count`` makes of a task's batches.

    It is added up by place in the array, so that much reaches the driver and no more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.asarray(count(batches), np.float64)
        filled = np.flatnonzero(part)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(part[filled])], ["place", "part"])

    found = df.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(size)
    total[found.column("place").to_numpy()] = found.column("part").to_numpy()
    return total
