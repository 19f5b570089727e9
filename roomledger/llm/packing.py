"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes its documents and packs their pieces in a single pass, with a bounded number of
open sequences (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First",
2001). Neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roomledger.llm.batches import text_slices
from roomledger.llm.columns import null_to_empty
from roomledger.llm.steps import use_small_batches
from roomledger.llm.tokenizing import ID_BYTES, TEXT_BYTES, Encoder, ids_to_bytes
from roomledger.runtime.sizes import estimate_size_bytes

# Every task leaves some sequences partially filled, so partitions smaller than this are coalesced.
MIN_TASK_BYTES = 2**21

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of a bitset is set if some bin has exactly ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open = self.opened = self._free_bits = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item by best fit and return its bin and offset. A new bin past the limit evicts the fullest."""
        if fitting_bits := self._free_bits >> length:
            free_slots = length + _lowest_set_bit(fitting_bits)
            bin_id = self._take(free_slots)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit(self._free_bits))
            free_slots, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_slots > length:
            self._by_free[free_slots - length].append(bin_id)
            self._free_bits |= 1 << (free_slots - length)
            self.open += 1
        return bin_id, self.capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self.open -= 1
        return bin_id


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize rows in small batches, replacing the ``text`` column with token ``ids``."""
    encoder = None
    for batch in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], TEXT_BYTES)
    ):
        encoder = encoder or Encoder(tokenizer_json)
        encoded = batch.drop_columns("text").append_column(
            "ids", encoder(batch["text"])
        )
        yield from (encoded[rows] for rows in text_slices(encoded["ids"]))
        pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row
    per piece with its ``doc_id``, ``piece`` index, ``start`` in the document, ``length``, token ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` in that sequence. Pieces in a sequence are contiguous.

    Null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored. Each task processes its rows in hash order, so that retries are
    deterministic and sorted input does not degrade the online heuristic.

    :param tokenizer_file: a ``tokenizers`` JSON file. It is read on the driver and sent to the executors.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    use_small_batches(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_bytes = ids_to_bytes([end_id])
        bins = OpenBins(capacity, open_bins)
        for batch in _tokenize_batches(batches, tokenizer_json):
            pieces = []
            for doc_id, partition_id, ids in zip(*batch.to_pydict().values()):
                ids += end_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, capacity)
                ):
                    piece_bytes = ids[ID_BYTES * start : ID_BYTES * (start + capacity)]
                    bin_id, offset = bins.place(length := len(piece_bytes) // ID_BYTES)
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            length,
                            piece_bytes,
                            partition_id << 32 | bin_id,
                            offset,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    num_partitions = min(
        max(1, math.ceil(estimate_size_bytes(docs) / MIN_TASK_BYTES)), 2**31 - 1
    )
    hash_ordered = texts.coalesce(num_partitions).sortWithinPartitions(
        xxhash64("doc_id", "text"), "doc_id"
    )
    return hash_ordered.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``lengths`` for an attention mask."""
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
