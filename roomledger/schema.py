"""Room and student entity definitions, and the schemas of all inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A record type. ``json_keys`` maps each JSON key, in serialization order, to its column."""

    name: str
    table: str
    schema: StructType
    json_keys: dict[str, str]

    @property
    def key(self) -> str:
        return self.json_keys["id"]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def document_column(self) -> str:
        """The name of the delivery column that holds this entity's JSON document."""
        return f"{self.table}_json"


ROOM = Entity(
    name="room",
    table="rooms",
    schema=struct(room_id=BIGINT, room_name=TEXT),
    json_keys={"id": "room_id", "name": "room_name"},
)
STUDENT = Entity(
    name="student",
    table="students",
    schema=struct(
        student_id=BIGINT,
        birthday=UTC_TIME,
        student_name=TEXT,
        room_id=BIGINT,
        sex=TEXT,
    ),
    json_keys={
        "birthday": "birthday",
        "id": "student_id",
        "name": "student_name",
        "room": "room_id",
        "sex": "sex",
    },
)
# In load order: a student may reference a room, so rooms are loaded first.
ENTITIES = (ROOM, STUDENT)


@dataclass(frozen=True)
class ColumnWidths:
    """The maximum length of each string column, in characters. Longer values are rejected, never truncated."""

    room_name: int = 9
    student_name: int = 50
    sex: int = 1

    def __post_init__(self) -> None:
        for column, width in vars(self).items():
            if type(width) is not int or width < 0:
                raise ValueError(
                    f"the width of {column} must be a whole number from 0, not {width!r}"
                )


DEFAULT_WIDTHS = ColumnWidths()

DELIVERIES = struct(delivery_id=BIGINT, rooms_json=TEXT, students_json=TEXT)
ROOM_FEED = struct(seq=BIGINT, sent_at=UTC_TIME, room_id=BIGINT, room_name=TEXT)
STUDENT_FEED = struct(
    seq=BIGINT,
    sent_at=UTC_TIME,
    student_id=BIGINT,
    birthday=TEXT,
    student_name=TEXT,
    room_id=BIGINT,
    sex=TEXT,
)
REPORT_REQUESTS = struct(
    request_id=BIGINT, report=TEXT, row_limit=TEXT, out_format=TEXT
)
