"""Concatenate JSON objects into complete documents within each partition.

Spark's JSON writer cannot write a file as a JSON array, and ``collect_list`` would need a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomledger.runtime.tasks import shipped


class JsonFraming(NamedTuple):
    """The extension and delimiters of a JSON file format. ``empty`` is the content of a file with no records."""

    extension: str
    opening: str
    separator: str
    closing: str
    empty: str


JSON_ARRAY = JsonFraming(
    "json", opening="[\n  ", separator=",\n  ", closing="\n]", empty="[]"
)
JSON_LINES = JsonFraming("jsonl", opening="", separator="\n", closing="", empty="\n")


def _build_document(chunks: list[pa.Array], frame: JsonFraming) -> pa.RecordBatch:
    records = pa.concat_arrays(chunks)
    body = pc.binary_join(
        pa.ListArray.from_arrays([0, len(records)], records), frame.separator
    )
    return pa.record_batch(
        [pc.binary_join_element_wise(frame.opening, body, frame.closing, "")],
        names=["value"],
    )


@shipped
def pack(
    batches: Iterator[pa.RecordBatch], frame: JsonFraming, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack consecutive records into documents of at most ``file_bytes``. An oversized record gets its own document."""
    max_body_bytes = file_bytes - len(frame.opening) - len(frame.closing)
    chunks, used_bytes = [], 0
    for batch in batches:
        records = batch.column(0).cast(pa.string())
        while len(records):
            cumulative_bytes = np.cumsum(
                pc.binary_length(records).to_numpy() + len(frame.separator)
            )
            split_index = max(
                int(
                    np.searchsorted(
                        cumulative_bytes, max_body_bytes - used_bytes, side="right"
                    )
                ),
                0 if chunks else 1,
            )
            if split_index:
                chunks.append(records[:split_index])
                used_bytes += cumulative_bytes[split_index - 1]
            records = records[split_index:]
            if len(records):
                yield _build_document(chunks, frame)
                chunks, used_bytes = [], 0
    if chunks:
        yield _build_document(chunks, frame)
