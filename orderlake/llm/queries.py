"""LLM data preparation queries that run with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text), each stored as ``<name>.parquet``. Queries that can be expressed in
SQL are followed by the DuckDB reference query used in tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import find_contamination
from orderlake.llm.documents import ensure_parallelism
from orderlake.llm.language_id import identify_languages, train_language_model
from orderlake.llm.line_templates import strip_recurring_lines
from orderlake.llm.mixing import allocate_copies, cyclic_weights
from orderlake.llm.personal_data import PII_TYPES
from orderlake.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from orderlake.llm.repeated_passages import remove_repeated_passages
from orderlake.llm.sanitising import TERM_KIND, sanitise
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.token_counts import count_tokens
from orderlake.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions for expensive text processing."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = near_duplicate_groups(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose templates recur across documents."""
    return strip_recurring_lines(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, is_item, doc_id, item_id::VARCHAR AS item_id,
               regexp_extract_all(
                   translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM (SELECT false AS is_item, doc_id, text FROM documents
              UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)),
    widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item),
    phrases AS (
        SELECT number, is_item, item_id, width, len(words) AS n_words, place,
               array_to_string(words[place:place + width - 1], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
              FROM texts JOIN widths ON width BETWEEN 1 AND len(words))),
    hits AS (
        SELECT own.number, item.item_id, unnest(range(own.place, own.place + own.width)) AS place
        FROM phrases own JOIN phrases item USING (phrase)
        WHERE NOT own.is_item AND item.is_item AND item.width = least(item.n_words, 10))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT number, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
    LEFT JOIN hits USING (number)
    GROUP BY number, doc_id, n_words
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted mix 1.5 times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    return allocate_copies(documents, cyclic_weights(documents, SOURCE_WEIGHTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_guess").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("best_guess")).alias("rejected"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate passages of at least 400 bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, encode(coalesce(text, '')) AS bytes
        FROM documents),
    windows AS (
        SELECT number, place, md5_number(bytes[place + 1:place + 400]) AS digest
        FROM (SELECT *, unnest(range(octet_length(bytes) - 399)) AS place FROM texts)),
    stops AS (
        SELECT number, place, true AS is_repeat FROM windows
        QUALIFY count(*) OVER (PARTITION BY digest) > 1
        UNION ALL SELECT number, octet_length(bytes), false FROM texts),
    gaps AS (
        SELECT *, lag(place + 400) OVER (PARTITION BY number ORDER BY place) AS covered
        FROM stops QUALIFY covered IS NULL OR covered < place),
    remainders AS (
        SELECT doc_id, octet_length(bytes) AS n_bytes, count(*) FILTER (is_repeat) AS n_spans,
               unhex(string_agg(hex(bytes[coalesce(covered, 0) + 1:place]), '' ORDER BY place))
                   AS kept
        FROM gaps JOIN texts USING (number)
        GROUP BY number, doc_id, n_bytes)
    SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
           sha256(kept) AS kept_sha256
    FROM remainders
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with 20% of labels ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    is_held_out = _in_fold(0, of=5)
    model = train_quality_model(documents, labels.filter(~is_held_out))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    counts = count_tokens(read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and sensitive term spans, along with its sanitised text."""

    def filter_spans_by_kind(name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == name)

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    pii_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind.name)).cast("long").alias(f"n_{kind.name}")
            for kind in PII_TYPES
        ),
        F.sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size(filter_spans_by_kind(TERM_KIND)).cast("long").alias("n_terms"),
        F.col("text").alias("sanitised_text"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null IDs match no fold."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(fold))
