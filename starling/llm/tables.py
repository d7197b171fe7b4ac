"""Small helpers shared by the operators of this package."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from starling.session import scratch_folder

#: Text handled at once inside a task, in bytes; one longer text is handled alone.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, purpose: str, **options: object) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back,
    so that later steps neither repeat its work nor lose it with an executor."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return_memory()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def return_memory() -> None:
    """Return the memory that Arrow and the C library keep for later use to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def hand_back_memory(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step`` for ``mapInArrow``, after which the worker returns unused memory. Workers outlive
    their task, and idle ones would hold on to it."""
    @wraps(step)
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        return_memory()

    return tidy


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into runs ``(start, length)`` of about ``limit`` bytes each."""
    if not len(texts):
        return
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(run)) + 1
    for start, end in zip([0, *edges], [*edges, len(texts)], strict=True):
        yield int(start), int(end - start)


def gather_lists(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                 values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists that ``codes`` name, where list ``c`` is
    ``values[starts[c]:starts[c] + lengths[c]]``. Returns the values and the offsets at
    which each list begins, with the end as last."""
    sizes = lengths[codes]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts[codes] - offsets[:-1], sizes) + np.arange(offsets[-1])
    return values[at], offsets
