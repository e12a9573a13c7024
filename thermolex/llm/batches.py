"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Characters of text that a task holds in its working arrays at a time.
SLICE_CHARS = 4_000_000


def text_slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", max_chars: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batches cut so that each slice holds about ``max_chars`` characters of text
    (one longer text makes a slice of its own), with the slice's texts; null reads as
    empty. Memory follows the slice, whatever the batch size."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        begin, size, texts = 0, 0, []
        for i in range(batch.num_rows):
            value = column[i].as_py() or ""
            if texts and size + len(value) > max_chars:
                yield batch.slice(begin, i - begin), texts
                begin, size, texts = i, 0, []
            texts.append(value)
            size += len(value)
        if texts:
            yield batch.slice(begin), texts
