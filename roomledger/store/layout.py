"""Bucket layout and skew-aware write partitioning for tables clustered by room."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    pmod,
    when,
)

from roomledger.operators.relational import find_skewed_keys

# Sentinel for a null room_id when counting rows per room.
_NULL_ROOM_KEY = -(2**63)


class BucketLayout(NamedTuple):
    """The bucketing of the rooms and students tables, in effect since load ``generation``.

    Students in skewed rooms (``crowded_rooms``) or with a null room would overload a bucket. Loads
    from ``crowded_since`` onward have written all of them to separate folders.
    """

    generation: int
    buckets: int
    crowded_rooms: list[int]
    crowded_since: int

    @property
    def is_crowded(self) -> Column:
        return isnull("room_id") | col("room_id").isin(self.crowded_rooms)

    def with_crowded(self, room_ids: Iterable[int], load_no: int) -> BucketLayout:
        skewed_rooms = sorted({*self.crowded_rooms, *room_ids} - {_NULL_ROOM_KEY})
        return (
            self
            if skewed_rooms == self.crowded_rooms
            else self._replace(crowded_rooms=skewed_rooms, crowded_since=load_no)
        )


def _null_safe_room_key() -> Column:
    return coalesce("room_id", lit(_NULL_ROOM_KEY))


def find_skewed_rooms(students: DataFrame, min_share: float) -> dict[int, float]:
    """Map each room that holds approximately ``min_share`` or more of the students to its share."""
    return (
        find_skewed_keys(students, _null_safe_room_key(), min_share)
        if min_share <= 1
        else {}
    )


def repartition_with_salt(
    students: DataFrame, num_partitions: int, skew_shares: dict[int, float]
) -> DataFrame:
    """Repartition students in one shuffle, salting the rooms in ``skew_shares`` (see :func:`find_skewed_rooms`).

    Other rooms use the bucketing hash, so if ``num_partitions`` is a multiple of the bucket count, each
    task writes a single bucket. Skewed rooms are spread over about ``num_partitions`` additional partitions.
    """
    salt_counts = [
        math.ceil(num_partitions * share / sum(skew_shares.values()))
        for share in skew_shares.values()
    ]
    partition_id = pmod(F.hash("room_id"), lit(num_partitions))
    if skew_shares:
        index = array_position(lit(list(skew_shares)), _null_safe_room_key()) - 1
        offset = get(lit(list(accumulate(salt_counts, initial=num_partitions))), index)
        salt_count = get(lit(salt_counts), index)
        partition_id = when(
            _null_safe_room_key().isin(*skew_shares),
            offset + pmod(F.hash("student_id"), salt_count),
        ).otherwise(partition_id)
    return students.repartitionById(num_partitions + sum(salt_counts), partition_id)
