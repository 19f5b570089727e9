"""Table definitions and load commit markers."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql.types import StructType

from roomledger.schema import BIGINT, INT, ROOM, STUDENT, Entity, struct
from roomledger.store.layout import BucketLayout


@dataclass(frozen=True)
class Table:
    """A stored table. The ``identity`` columns, if any, form a unique key that loads must enforce."""

    name: str
    schema: StructType
    identity: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus ``load_no``, the number of the load that wrote each row."""
        return struct(self.schema, load_no=BIGINT)


# The source of each row: a feed record or a position in a delivery. Null for imported rows.
LINEAGE_SCHEMA = struct(seq=BIGINT, delivery_id=BIGINT, pos=INT)

ROOMS = Table(ROOM.table, struct(ROOM.schema, LINEAGE_SCHEMA), (ROOM.key,))
STUDENTS = Table(STUDENT.table, struct(STUDENT.schema, LINEAGE_SCHEMA), (STUDENT.key,))

# Sort order within each file of a clustered table.
SORT_ORDERS = {ROOMS.name: ("room_id",), STUDENTS.name: ("room_id", "birthday", "sex")}


def table_of(entity: Entity) -> Table:
    return ROOMS if entity is ROOM else STUDENTS


class TablePart(NamedTuple):
    """A folder of Parquet files that one load appended to a table; ``path`` is relative to the store."""

    table: str
    load_no: int
    path: str
    crowded: bool = False


@dataclass
class CommitMarker:
    """Commit metadata for one load: the tables it ``replaced``, the parts it appended, and stream or summary progress."""

    replaced: list[str] = field(default_factory=list)
    parts: list[TablePart] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    layout: BucketLayout | None = None

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> CommitMarker:
        data = json.loads(text)
        parts = [TablePart(*part) for part in data["parts"]]
        layout = data["layout"] and BucketLayout(*data["layout"])
        return cls(data["replaced"], parts, data["progress"], layout)
