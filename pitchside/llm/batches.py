"""Run Arrow-batch code over a DataFrame while keeping its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from pitchside.session import scratch_dir

# Rows handed to the Python code at once: keeps texts of 100 KB within some tens of MB.
ROWS = 512


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def add_columns(
    df: DataFrame,
    inputs: list[str],
    fields: list[StructField],
    start: Callable[[], Callable[..., list[pa.Array]]],
) -> DataFrame:
    """`df` with the columns `fields`, computed from the columns `inputs`.

    `start` runs once per task and returns the function that maps the input
    columns of a batch to the new ones. A column that `df` already has under a
    new column's name, in any case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [i for i, name in enumerate(df.columns) if name.lower() not in new]
    used = [df.columns.index(name) for name in inputs]
    schema = StructType([df.schema.fields[i] for i in kept] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in small_batches(batches):
            made = compute(*(batch.column(i) for i in used))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], names=names)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once and kept as a table in the cluster's shared checkpoint folder.

    Later steps read the table, also after executors are lost. Its folder bears
    `name`; it can be deleted once the results that build on it are stored.
    """
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
