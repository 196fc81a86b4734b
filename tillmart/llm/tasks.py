"""Helpers for running NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import tillmart
from tillmart.files import Location
from tillmart.scratch import scratch_path

BLOCK_BYTES = 2 << 20


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of about ``BLOCK_BYTES`` of text.

    Longer texts are not split, so a task needs up to 20 times its longest text in memory, regardless of row count.
    """

    def apply_in_blocks(texts, *arrays):
        return pa.concat_arrays(
            [
                func(texts[row_slice], *(a[row_slice] for a in arrays))
                for row_slice in blocks(texts)
            ]
        )

    ship_library()
    # Mark the UDF nondeterministic so the optimiser doesn't duplicate the call in every filter on its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()(
        text, *extra_cols
    )


def blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``BLOCK_BYTES`` each, or one empty slice for empty input."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // BLOCK_BYTES)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, end)
        # Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def ship_library() -> None:
    """Distribute the package to the executors so it doesn't have to be installed there."""
    _ship_once(SparkSession.active().sparkContext)


@lru_cache(maxsize=1)
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(tillmart.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that was already distributed with --py-files.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_location = (
        Location(SparkSession.active(), scratch_path(SparkSession.active(), "code"))
        / "tillmart-code.zip"
    )
    archive_location.create(buffer.getvalue())
    context.addPyFile(archive_location.uri)
