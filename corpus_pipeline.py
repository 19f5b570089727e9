"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return a DataFrame with the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roomledger.llm import mixing, near_dedup, pii, toxicity
from roomledger.llm.pii_examples import generate_synthetic_examples
from roomledger.llm.queries import (
    standard_mix,
    standard_packing,
    table,
    training_labels,
)
from roomledger.llm.steps import StepMaterializer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity grammar. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.learn_insult_lexicon(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the lowest id per cluster."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII in every document and recompute ``n_chars`` (null for a null text)."""
    redacted = pii.redact(docs, pii.fit_span_model(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Each appears zero, one or two times."""
    return mixing.sample_mix(docs, standard_mix(mixing.measure(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and position."""
    return standard_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    never recomputes an earlier stage. Intermediate output is deleted once the next stage completes.
    """
    docs = table(spark, sf_dir, "documents")
    prev_materializer = None
    for _, stage in STAGES:
        materializer = StepMaterializer(spark)
        docs = materializer.materialize(stage(spark, docs, sf_dir))
        if prev_materializer:
            prev_materializer.close()
        prev_materializer = materializer
    return docs
