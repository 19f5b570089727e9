"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, create_df

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "naïve 東京 \U0001f600 a\xa0b \x00 c\x1fd",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """fields row row_key entry source_key _salt salt size score spans anchors lone_anchors listed_id
    position digest piece number node count task ids key draw shard n_words payload header tree""".split()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_df_from_ddl(spark, ddl, rows):
    return create_df(spark, StructType.fromDDL(ddl), rows)


def documents(spark, rows):
    return create_df_from_ddl(spark, "doc_id long, text string", rows)


def make_edge_case_rows():
    """Return rows with null, empty, short and very long texts, a duplicate row, a duplicate id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 60_000), "x" * 300_000])
    )
    rows += [
        (20, make_random_text(2, 50)),
        (20, make_random_text(2, 50)),
        (21, make_random_text(3, 50)),
        (21, make_random_text(4, 50)),
    ]
    return [
        *rows,
        (None, make_random_text(5, 50)),
        (None, make_random_text(6, 50)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_matches_sql(result, data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
