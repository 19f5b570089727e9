"""The insult and email address in this module are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from roomledger.runtime.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    create_df_from_ddl,
    with_conflicting_columns,
)

INJECTED_DOCS = [
    (40, f"{make_random_text(40, 80)}. You are an idiot."),
    (41, make_random_text(41, 200)),
    (42, make_random_text(41, 199)),
    (43, "write to ann@example.com soon"),
]


def write_dataset(spark, output_dir, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": expr("string(doc_id % 2)"),
        "n_chars": expr("bigint(len(text))"),
    }
    with_conflicting_columns(
        documents(spark, rows).withColumns(metadata_columns)
    ).write.parquet(f"{output_dir}/documents.parquet")
    create_df_from_ddl(spark, "doc_id long, toxic int", [(41, 0)]).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_dataset(spark, tmp_path, make_edge_case_rows() + INJECTED_DOCS)
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_rows = {}
    id_counts = {"input": Counter(row.doc_id for row in docs_df.collect())}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == source_df.dtypes
        stage_rows[name] = docs_df.collect()
        id_counts[name] = Counter(row.doc_id for row in stage_rows[name])

    assert id_counts["input"] - id_counts["toxicity"] == {40: 1}
    assert id_counts["toxicity"] - id_counts["near_dedup"] == {20: 1, 42: 1}
    [redacted_row] = set(stage_rows["pii"]) - set(stage_rows["near_dedup"])
    assert (redacted_row.text, redacted_row.n_chars) == (
        "write to [EMAIL] soon",
        21,
    ) and id_counts["pii"] == id_counts["near_dedup"]
    assert (
        set(stage_rows["mixing"]) <= set(stage_rows["pii"])
        and max(Counter(stage_rows["mixing"]).values()) == 2
    )
    assert (
        Counter(row.doc_id for row in stage_rows["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )


@pytest.mark.parametrize(
    "rows, packed", [(INJECTED_DOCS, {41, 43}), ([], set())], ids=["planted", "empty"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, packed):
    assert {
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_dataset(spark, tmp_path, rows)
        ).collect()
    } == packed
