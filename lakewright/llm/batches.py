"""Shared helpers: stored intermediate tables and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakewright.workspace import run_folder

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back, so later steps neither repeat nor lose it."""
    folder = run_folder(df.sparkSession, f"corpus/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batches: Iterator[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose column number ``text`` holds about ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The column's texts, with null as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()
