"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Each job runs one operator over a full table and returns
row-level results, with digests in place of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from roomledger.llm import mixing, pii, toxicity, vector_search, warc
from roomledger.llm.archive import Archive
from roomledger.llm.columns import null_to_empty, split_words
from roomledger.llm.near_dedup import near_duplicate_groups
from roomledger.llm.packing import pack_documents
from roomledger.llm.pii_examples import generate_synthetic_examples
from roomledger.llm.pii_patterns import HIGH_CONFIDENCE_PATTERNS
from roomledger.llm.sharding import assign_shards
from roomledger.llm.substring_dedup import remove_repeated_passages
from roomledger.operators.relational import skew_join
from roomledger.queries.workspace import Workspace
from roomledger.runtime.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return whether a document is in the third of the corpus held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~_is_held_out())


def standard_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 3, 1 and 2, a budget of 150% of all words, and at most two epochs."""
    return mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, capacity=2048, end_id=0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the ``held_out`` documents' labels."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.learn_insult_lexicon(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. These shards are repacked, not grown incrementally."""
    docs = table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    )
    return assign_shards(docs, shards=40, carry=["text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    sizes = mixing.measure(table(spark, data_dir, "documents"))
    return mixing.count_copies(sizes, standard_mix(sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product, excluding itself, of each embedding with an id divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding").alias("vector")
    )
    return vector_search.top_k(
        vector_search.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity of at least 0.85 on three-word shingles."""
    groups = near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export them to WARC with revisit records for duplicate payloads, and list the records."""
    workspace = Workspace(spark, "archived_pages")
    page_id = warc.get_header_field("WARC-Page-ID").cast("long")
    archive = Archive.create(
        warc.page_records(table(spark, data_dir, "pages")), workspace.path("archive")
    )
    warc.write_warc(
        archive.with_revisits(order=page_id, min_bytes=0), workspace.path("warc")
    )

    records = materialize(
        warc.read_warc(spark, workspace.path("warc")).select(
            page_id.alias("page_id"),
            warc.get_header_field("WARC-Type").alias("record_type"),
            coalesce(
                warc.get_header_field("WARC-Refers-To"),
                warc.get_header_field("WARC-Record-ID"),
            ).alias("response_id"),
            length("payload").cast("long").alias("payload_bytes"),
            warc.sha1_base32("payload").alias("payload_digest"),
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "original")
    )
    resolved = skew_join(
        records.drop("payload_bytes", "payload_digest"),
        responses,
        ["response_id"],
        "left",
        ["page_id"],
    )
    refers_to = when(col("record_type") == "revisit", col("original"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the high-confidence spans."""

    def serialize_spans(column_name: str) -> Column:
        return array_join(
            transform(
                column_name,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = pii.find_personal_data(
        table(spark, data_dir, "documents"),
        pii.fit_span_model(generate_synthetic_examples(spark)),
    )
    digest = sha2(serialize_spans("certain_spans"), 256)
    return pii_df.select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_PATTERNS),
        digest.alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = standard_packing(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
