"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import run_location

#: Text bytes that one step of a Python task holds at a time.
SLICE_BYTES = 8 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared checkpoint folder and read it back.

    Later steps then start from stored rows, also after an executor is lost.
    """
    path = run_location(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if a count shows at most ``max_rows`` rows, else as it is.

    ``df`` should be stored, as it is read once for the count.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``max_bytes`` in each (one row at least)."""
    for batch in batches:
        start, n = 0, batch.num_rows
        while start < n:
            size = max(1, batch.column(column).slice(start).nbytes)
            take = max(1, min(n - start, (n - start) * max_bytes // size))
            while take > 1 and batch.column(column).slice(start, take).nbytes > 2 * max_bytes:
                take = (take + 1) // 2
            yield batch.slice(start, take)
            start += take


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and for each word the number of its text.

    Only ASCII white space separates words.  Null and empty texts have none.
    """
    lists = pc.ascii_split_whitespace(texts)
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), text.filter(real).to_numpy().astype(np.int64)


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per pair of 32-bit numbers: equal for equal pairs, and in the order of the pairs."""
    pairs = (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)
    return np.unique(pairs, return_inverse=True)[1]
