"""Small edge-case datasets. All names and malformed text are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.support import SCHEMAS, create_arrow_table, make_delivery, room, make_student

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

BIRTHDAY_TEXTS = [
    None,
    "2003-12-31",
    "2004-02-29 23:59:59",
    "2004-01-01T01:00:00+03:00",
    "2003-12-31T23:30:00-00:45",
    "2004-06-15T12:00:00.1234567Z",
    "1969-12-31T23:59:59.9999999",
    "2004-06-15T12:00:00.5+14:00",
    "2004-06-15T12:00:00-14:00",
    "2021-03-14T02:30:00",
    "1582-10-10",
    "0001-01-01T00:00:00",
    "0001-01-01T00:00:00-00:01",
    "9999-12-31T23:59:59.9999999",
    "2031-05-05",
    "",
    "junk",
    " 2003-12-31",
    "2003-12-31\n",
    "2003-12-31Z",
    "2003-12-31T",
    "2003-12-31t00:00:00",
    "2003-12-31T00:00",
    "2003-12-31T24:00:00",
    "2003-12-31T00:60:00",
    "2003-12-31T00:00:60",
    "2003-12-31T00:00:00.",
    "2003-12-31T00:00:00.12345678",
    "2003-12-31T00:00:00+14:01",
    "2003-12-31T00:00:00+03:60",
    "2003-12-31T00:00:00+0300",
    "2003-12-31T00:00:00-ab:cd",
    "2003-02-29",
    "1900-02-29",
    "2003-13-01",
    "2003-1-1",
    "0000-12-31T23:00:00-05:00",
    "0001-01-01T00:00:00+00:01",
    "9999-12-31T23:59:59-00:01",
    "٢٠٠٣-12-31",
]

BIRTHDAYS = [
    None,
    datetime(2003, 12, 31, 23, 59, 59, 999999),
    datetime(2004, 1, 1),
    datetime(2002, 6, 15, 12, 0, 0, 500000),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 11, 7, 1, 30),
    datetime(1582, 10, 10),
    datetime(1, 1, 1, 0, 0, 0, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 5, 5),
    datetime(2026, 5, 5),
]

NAMES = [
    None,
    "",
    "  ",
    "None",
    " Ana Li ",
    "ana li",
    '<a b="c">&amp;\'</Data>]]>',
    "back\\slash\ttab",
    "line\r\nbreak\rand\nmore \x85",
    "bell\x07",
    "nul\x00",
    "not a character \uffff",
    "😀" * 50,
    '{"id": 1}',
]

SEXES = [None, "M", "M", "m", "F", "f", "", " ", "Ж", "ж", "М", "\t", "😀"]

DOCUMENTS = [
    None,
    "",
    "  ",
    "[]",
    " \r\n[ ]\t",
    "null",
    "7",
    '"[]"',
    '{"id": 1}',
    '{"students": [{"id": 1}]}',
    '[{"id": 1}',
    '[{"id": 1}, {"id": ',
    '[{"id": 1},]',
    '[{"id": 1,}]',
    "[{'id': 1}]",
    "[{id: 1}]",
    '[{"id": 01}]',
    '[{"id": NaN}]',
    '[{"id": 1, "extra": {"a": Infinity}}]',
    '[{"id": 1, "name": "raw\ttab"}]',
    r'[{"id": 1, "name": "\x"}]',
    '[{"id": 1} /* note */]',
    '[{"id": 1}] junk',
    '[{"id": 1}]]',
    '[{"id": 1}],',
    '[{"id": 1}] [{"id": 2}]',
    '[{"id": 1}], [{"id": 2}]',
    '[{"id": 1}], [{"seal": 0}]]} junk',
    '[]], "parts": [[], [{"id": 2}]',
    '\ufeff[{"id": 1}]',
    '[{"id": 1}]\x0c',
    '[null, 0, "", "deleted", true, [], [{"id": 4}], {}, {"id": 5, "name": "kept"}]',
    r'["{\"id\": 1, \"name\": \"text\"}", "\u007b\u0022id\u0022: 2}", {"id": 3, "name": "a\"b\\"}]',
    '[{"id": 1, "id": 2, "name": "first", "name": null}, {"name": null, "name": "last", "id": 3}]',
    '[{"ID": 1, "Name": "x", "": 0, "error": "y", "nested": {"id": 9, "name": "z"}}]',
    '[{"id": "7"}, {"id": "007"}, {"id": "-7"}, {"id": "+7"}, {"id": " 7"}, {"id": "7\\n"}, {"id": "٧"}, {"id": ""}]',
    '[{"id": 7.0}, {"id": 7e0}, {"id": true}, {"id": [7]}, {"id": null}, {"id": {"id": 7}}]',
    f'[{{"id": {HIGHEST_ID}}}, {{"id": {HIGHEST_ID + 1}}}, {{"id": {LOWEST_ID}}}, {{"id": "{LOWEST_ID - 1}"}}]',
    '[{"id": 8, "name": 12, "sex": 1, "room": "4B", "birthday": 2003}]',
    '[{"id": 9, "name": false, "sex": [], "room": 1.5}]',
    '[{"id": 11, "name": 1.50}, {"id": 12, "name" : 12345678.5 , "sex": 1E2}, {"id": 13, "name": "\\"name\\": 1.0,"}]',
    '[{"id": 1, "name": 01}]',
    r'[{"\u0069d": 10, "name": "\u00e9\ud83d\ude00\n\/"}]',
]

REQUESTS = [
    ("rooms_students_count", None, "json"),
    ("rooms_students_count", "0", "XML"),
    ("rooms_students_count", "x", "json"),
    ("min_avg_age_rooms", "002", "Json"),
    ("min_avg_age_rooms", "0", "xml"),
    ("max_age_difference_rooms", "999999999", "xml"),
    ("max_age_difference_rooms", "1000000000", "xml"),
    ("max_age_difference_rooms", "3\n", "xml"),
    ("max_age_difference_rooms", "-1", "xml"),
    ("gender_mismatch_rooms", None, "json"),
    ("gender_mismatch_rooms", None, " json"),
    ("Gender_Mismatch_Rooms", None, "json"),
    (None, None, "json"),
    ("gender_mismatch_rooms", "", None),
]


def make_interdependent_deliveries(seed, count):
    """Generate deliveries that reference rooms and students from both earlier and later deliveries."""
    rng = random.Random(seed)

    def make_random_room():
        return rng.choice([room, room, room, room, lambda room_id: {"id": room_id}])(
            rng.randrange(count)
        )

    def make_random_student():
        student_id = rng.randrange(2 * count)
        return (
            {"id": student_id}
            if rng.random() < 0.1
            else make_student(student_id, rng.choice([None, rng.randrange(count)]))
        )

    def make_document(make_record, delivery_index):
        records = [make_record() for _ in range(rng.randrange(4))]
        tagged_records = [
            record | {"name": f"{delivery_index}.{pos}"} if len(record) > 1 else record
            for pos, record in enumerate(records)
        ]
        return None if rng.random() < 0.03 else tagged_records

    return [
        make_delivery(
            n * 3 - 20,
            make_document(make_random_room, n),
            make_document(make_random_student, n),
        )
        for n in range(count)
    ]


def make_edge_case_tables(seed=11):
    """Generate every table with nulls, duplicates, extreme values and hot keys covering a third of the rows."""
    rng = random.Random(seed)

    def sample_skewed_key(hot_key, other_keys):
        return hot_key if rng.random() < 0.35 else rng.choice(other_keys)

    def sample_sent_at():
        typical = datetime(2023, 3, 1) + timedelta(
            seconds=rng.randrange(25 * 86400), microseconds=rng.randrange(2)
        )
        edge_cases = [
            None,
            datetime(2023, 3, 12, 2, 30),
            datetime(2023, 3, 13),
            datetime(1969, 12, 31),
        ]
        return rng.choice([typical] * 12 + edge_cases)

    def with_duplicates(rows):
        rows = (
            rows
            + rng.sample(rows, len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    room_ids = [None, LOWEST_ID, HIGHEST_ID, *range(-5, 90)]
    rooms = [(room_id, rng.choice(NAMES)) for room_id in [LOWEST_ID, *range(-3, 45)]]
    students = [
        (
            student_id,
            rng.choice(BIRTHDAYS),
            rng.choice(NAMES),
            sample_skewed_key(1, room_ids),
            rng.choice(SEXES + ["M  ", "male"]),
        )
        for student_id in [LOWEST_ID, HIGHEST_ID, *range(-10, 400, 3)]
    ]
    room_feed = [
        (
            seq,
            sample_sent_at(),
            sample_skewed_key(50, room_ids[:80]),
            rng.choice([None, "", "Room #999", "Room #1000", "😀" * 9, " " * 10]),
        )
        for seq in range(-7, 500, 4)
    ]
    student_feed = [
        (
            seq,
            sample_sent_at(),
            sample_skewed_key(4, [None, None, None, *range(-12, 300)]),
            rng.choice(BIRTHDAY_TEXTS + BIRTHDAY_TEXTS[:15] * 4),
            rng.choice(NAMES + ["x" * 51] + [f"Name {i}" for i in range(12)]),
            sample_skewed_key(1, room_ids),
            rng.choice(SEXES + ["M "]),
        )
        for seq in range(-9, 3000, 5)
    ]
    deliveries = make_interdependent_deliveries(seed, 80)
    for i, text in enumerate(DOCUMENTS):
        deliveries += [
            make_delivery(1000 + 2 * i, text),
            make_delivery(1001 + 2 * i, [], text),
        ]
    for i, birthday in enumerate(BIRTHDAY_TEXTS):
        record = make_student(
            5000 + i,
            1,
            birthday=birthday,
            name=rng.choice(NAMES),
            sex=rng.choice(SEXES),
        )
        deliveries.append(
            make_delivery(
                2000 + i, [], json.dumps([record], ensure_ascii=i % 2 == 0, indent=2)
            )
        )
    return {
        "rooms": rooms,
        "students": students,
        "room_feed": with_duplicates(room_feed),
        "student_feed": with_duplicates(student_feed),
        "deliveries": with_duplicates(deliveries),
        "report_requests": [(i - 1, *request) for i, request in enumerate(REQUESTS)],
    }


def write(output_dir, tables):
    """Write a dataset as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
