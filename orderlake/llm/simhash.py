"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import make_text_udf
from orderlake.llm.documents import (
    join_document_results,
    document_key,
    skew_aware_join,
    quoted_columns,
    store,
)
from orderlake.llm.gray_index import BITS
from orderlake.llm.hamming_links import find_hamming_edges
from orderlake.operators.components import connected_components
from orderlake.workspace import unique_suffix

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in more than half of the word shingle hashes.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprint, shingle_words)
    return make_text_udf(lambda texts: list(map(fingerprint_fn, texts)), "long")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster documents and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is identified by its minimum ``doc_id``. All null and blank texts are in one
    component. A null ID is used only if the component has no other. Duplicate rows are preserved.
    """
    fingerprints, clusters = _cluster_fingerprints(
        documents, shingle_words, max_distance
    )
    return skew_aware_join(fingerprints, clusters, "fingerprint", "n_rows").select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum ID in each component from :func:`near_duplicate_groups`.

    Ties are broken by a hash of the row's values, so the result is deterministic.
    """
    fingerprints, clusters = _cluster_fingerprints(
        documents, shingle_words, max_distance
    )
    duplicates = (
        skew_aware_join(fingerprints, clusters, "fingerprint", "n_rows")
        .groupBy("document", (F.col("document") == F.col("leader")).alias("leads"))
        .count()
        .filter(~F.col("leads") | (F.col("count") > 1))
    )
    duplicates = store(duplicates, "near-duplicates")
    joined, doc_result = join_document_results(documents, duplicates)
    unique_docs = joined.filter(doc_result.isNull()).select(quoted_columns(documents))
    duplicated_leaders = duplicates.filter("leads")
    return (
        unique_docs
        if duplicated_leaders.isEmpty()
        else unique_docs.union(_deduplicate_documents(documents, duplicated_leaders))
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``n_rows`` and cluster ``leader``."""
    fingerprints = documents.select(
        document_key(), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = store(fingerprints, "fingerprints")
    sort_key = F.struct(F.isnull("document.doc_id").alias("no_id"), "document")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), F.min(sort_key).alias("first")
    )
    distinct_fingerprints = store(distinct_fingerprints, "distinct-fingerprints")
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    nodes = store(
        distinct_fingerprints.join(components, "fingerprint", "left"),
        "linked-fingerprints",
    )
    isolated = nodes.filter(F.isnull("least"))
    connected = nodes.filter(F.isnotnull("least"))
    leaders = connected.groupBy("least", "size").agg(F.min("first").alias("first"))
    leaders = store(leaders, "leaders")
    connected = skew_aware_join(
        connected.drop("first", "size"), leaders, "least", "size"
    )
    clusters = isolated.unionByName(connected).select(
        "fingerprint", "n_rows", F.col("first.document").alias("leader")
    )
    return fingerprints, store(clusters, "fingerprint-groups")


def _deduplicate_documents(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row for each document listed in ``duplicates``."""
    columns = quoted_columns(documents)
    row_number_col = f"number_{unique_suffix()}"
    joined, doc_result = join_document_results(documents, duplicates)
    dedup_window = Window.partitionBy(doc_result["document"]).orderBy(
        F.xxhash64(F.to_json(F.struct(*columns)))
    )
    return (
        joined.filter(doc_result.isNotNull())
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .select(columns)
    )
