"""Tests for transactional delivery loads."""

import pytest
from roomledger.schema import ROOM
from tests.support import make_deliveries, make_delivery, delivery_rows, collect_tuples


def test_preserves_raw_json_text_of_non_string_values(spark):
    values = [
        '{"name":1}',
        "[1.50]",
        "1.0000000000",
        "-0",
        "1E5",
        "true",
        '{"a":[2.0e-1,"3.50,\\"]"]}',
        "9" * 1200,
    ]
    texts = [f'[{{"id": 1, "n\\u0061me": {value}}}]' for value in values]
    texts += [
        '[1.50, {"name": "\\" 1.50, ", "x": 1.50}]',
        '[{"name": 01.5}]',
        "[{1.5: 2.5}]",
        '[{"name": 1.}]',
    ]
    records_df = (
        make_deliveries(
            spark,
            *(
                make_delivery(delivery_id, text)
                for delivery_id, text in enumerate(texts)
            ),
        )
        .records(ROOM)
        .rows
    )
    actual = collect_tuples(
        records_df.orderBy("delivery_id", "pos").select("status", "room_name")
    )
    assert (
        actual
        == [("readable", value) for value in [*values, None, '" 1.50, ']]
        + [("unreadable", None)] * 3
    )
