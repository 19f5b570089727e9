"""Pure-Python, record-at-a-time reference implementation of the load rules, used to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from tests.support import read_rows

KEYS = {"room": ("id", "name"), "student": ("id", "birthday", "name", "room", "sex")}
WIDTHS = {("room", "name"): 9, ("student", "name"): 50, ("student", "sex"): 1}


def to_moment(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,7}))?(?:Z|([+-])(\d\d):(\d\d))?)?",
        text,
        re.ASCII,
    )
    if not match:
        return None
    *datetime_parts, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    if int(minutes) > 59 or offset > timedelta(hours=14):
        return None
    try:
        return datetime(*map(int, datetime_parts), int(fraction.ljust(6, "0")[:6])) + (
            offset if sign == "-" else -offset
        )
    except (ValueError, OverflowError):
        return None


def to_id(text):
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


@dataclass
class Record:
    sent: dict
    values: dict = field(default_factory=dict)
    faults: dict = field(default_factory=dict)

    @property
    def id(self):
        return self.values["id"]

    @property
    def row(self):
        return tuple(self.values.values())

    def reasons(self, rooms):
        """Return validation errors as ``key:error`` strings, including a room reference not found in ``rooms``."""
        room_id = self.values.get("room")
        foreign_key_errors = (
            {} if room_id is None or room_id in rooms else {"room": "unknown_room"}
        )
        return [
            f"{key}:{error}"
            for key, error in (self.faults | foreign_key_errors).items()
        ]


def validate_record(element, entity):
    record = Record(element if isinstance(element, dict) else {})
    for key in KEYS[entity]:
        raw_value = record.sent.get(key)
        text = (
            raw_value
            if raw_value is None or isinstance(raw_value, str)
            else json.dumps(raw_value, separators=(",", ":"))
        )
        convert = {"id": to_id, "room": to_id, "birthday": to_moment}.get(key, str)
        record.values[key] = None if text is None else convert(text)
        if key not in record.sent:
            record.faults[key] = "missing_key"
        elif text is None and key == "id":
            record.faults[key] = "null_id"
        elif text is not None and record.values[key] is None:
            record.faults[key] = "unconvertible"
        elif text is not None and len(text) > WIDTHS.get((entity, key), len(text)):
            record.faults[key] = "too_long"
    return record


def parse_records(document, entity):
    """Parse and validate a document's records, or return None if it is not a valid JSON array."""
    try:
        elements = json.loads(document, parse_float=str, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return (
        [validate_record(element, entity) for element in elements]
        if isinstance(elements, list)
        else None
    )


def parse_delivery_documents(deliveries, entity):
    """Return ``(delivery_id, text, records)`` for each distinct delivery, ordered by delivery ID."""
    texts = {
        delivery_id: rooms if entity == "room" else students
        for delivery_id, rooms, students in deliveries
    }
    return [
        (delivery_id, text, parse_records(text, entity))
        for delivery_id, text in sorted(texts.items())
    ]


def parse_all_records(deliveries, entity):
    documents = parse_delivery_documents(deliveries, entity)
    return [
        (delivery_id, pos, record)
        for delivery_id, _, records in documents
        for pos, record in enumerate(records or [])
    ]


class ReferenceTables:
    """In-memory tables where ``rows[entity][id]`` is the stored row followed by its source delivery ID and position."""

    def __init__(self, rooms=(), students=()):
        self.rows = {
            "room": {row[0]: (*row, None, None) for row in rooms},
            "student": {row[0]: (*row, None, None) for row in students},
        }

    @classmethod
    def of(cls, data_dir):
        return cls(read_rows(data_dir, "rooms"), read_rows(data_dir, "students"))

    def _apply(self, delivery_id, pass_number, documents):
        """Apply one delivery atomically and return its delivery log row."""
        staged_rows = {entity: dict(rows) for entity, rows in self.rows.items()}
        skipped_count = 0
        for entity, text in zip(KEYS, documents):
            records = parse_records(text, entity)
            if records is None:
                return (
                    delivery_id,
                    f"{entity}s_unreadable",
                    None,
                    0,
                    0,
                    0,
                    None,
                    "missing" if text is None else "unreadable",
                )
            for pos, record in enumerate(records):
                if record.id in staged_rows[entity]:
                    skipped_count += 1
                elif reasons := record.reasons(staged_rows["room"]):
                    return (
                        delivery_id,
                        f"bad_{entity}",
                        None,
                        0,
                        0,
                        0,
                        pos,
                        ",".join(reasons[: len(record.faults) or 1]),
                    )
                else:
                    staged_rows[entity][record.id] = (*record.row, delivery_id, pos)
        inserted_counts = [
            len(staged_rows[entity]) - len(self.rows[entity]) for entity in KEYS
        ]
        self.rows = staged_rows
        return (
            delivery_id,
            "loaded",
            pass_number,
            *inserted_counts,
            skipped_count,
            None,
            None,
        )

    def load(self, deliveries, retry=False):
        """Apply each delivery as a transaction and return the delivery log."""
        pending, log, pass_number = (
            {delivery_id: documents for delivery_id, *documents in deliveries},
            {},
            0,
        )
        while True:
            pass_number += 1
            log |= {
                delivery_id: self._apply(delivery_id, pass_number, documents)
                for delivery_id, documents in sorted(pending.items())
            }
            rejected = {
                delivery_id: documents
                for delivery_id, documents in pending.items()
                if log[delivery_id][1] != "loaded"
            }
            if not retry or rejected == pending:
                return list(log.values())
            pending = rejected

    def load_records(self, deliveries):
        """Load records individually and return the quarantined rows."""
        quarantine = []
        for entity, rows in self.rows.items():
            for delivery_id, pos, record in parse_all_records(deliveries, entity):
                if record.id in rows:
                    continue
                if reasons := record.reasons(self.rows["room"]):
                    quarantine.append(
                        (entity, record.id, delivery_id, pos, ",".join(reasons))
                    )
                else:
                    rows[record.id] = (*record.row, delivery_id, pos)
        return quarantine

    def listing(self):
        """Return the union of both tables as ``(entity, id, name, birthday, room, sex, delivery, pos)`` tuples."""
        rooms = [
            ("room", key, name, None, None, None, *lineage)
            for key, name, *lineage in self.rows["room"].values()
        ]
        return rooms + [
            ("student", key, name, birthday, *rest)
            for key, birthday, name, *rest in self.rows["student"].values()
        ]
