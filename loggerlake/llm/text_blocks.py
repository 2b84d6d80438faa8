"""Arrow text columns as flat numpy arrays, in blocks of bounded size.

A block holds whole texts only; a text longer than the block size gets a block
of its own. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 400_000
#: Bytes of a batch of rows sent to Python, from which it is closed.
BATCH_BYTES = 2_000_000


def send_small_batches(spark: SparkSession) -> None:
    """Set how many bytes of rows the session sends to Python at a time to ``BATCH_BYTES``.

    Spark counts 10,000 rows to a batch, which are some tens of megabytes of
    text for each running task, held by the executor and by Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class TextBlock(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch and their UTF-8 bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of about ``block_bytes``."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = np.searchsorted(offsets, offsets[first] + block_bytes, "right") - 1
        last = int(min(max(first + 1, end), len(texts)))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
