"""Reading text columns inside Arrow-based tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows that a task works on at a time, so that long texts don't add up in its memory.
SLICE_ROWS = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8_values(batch: pa.RecordBatch, column: int | str) -> list[bytes]:
    """A text column as UTF-8 bytes; null as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Words are runs of anything but ASCII white space (space and U+0009 to U+000D)."""
    return text.split()
