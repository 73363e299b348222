"""Exact substring deduplication at the byte level (Lee et al., ACL 2022).

Uses a sparse, distributed suffix array:

1. Assign one anchor to each window. Keep only suffixes at anchors whose leading bytes occur more
   than once, along with the preceding bytes covered by their windows.
2. Range-partition the suffixes into buckets by their leading bytes, using boundaries sampled by
   Spark. Ties are salted by position, so frequent passages do not cause skew.
3. Sort each bucket with multikey quicksort, both by suffix and by preceding bytes. The longest
   common prefix (LCP) lengths of adjacent entries identify exactly which windows are equal.
4. Compare one representative of each boundary window across buckets. A window can only have a
   duplicate in another bucket if it matches its bucket's first or last suffix from the anchor on.

Hashes are only used to select candidates. Every removal is verified by byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.anchors import ANCHORS_SCHEMA, ByteWindows, find_anchors
from orderlake.llm.arrays import merge_spans, make_text_udf, remove_spans
from orderlake.llm.documents import (
    join_document_results,
    evaluate_once,
    document_key,
    skew_aware_join,
    join_text_results,
    store,
    task_count,
)
from orderlake.llm.suffix_sort import sort_strings

Batches = Iterator[pa.RecordBatch]

MIN_BYTES = 400
SUFFIXES_PER_BUCKET = 30_000
DEDUPED_TEXT_SCHEMA = (
    "n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_bucket: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs at
    another position, in the same or another document. All occurrences are removed, including
    overlapping ones. The removed ``spans`` are maximal and use UTF-8 byte offsets, so they may end
    mid-character. Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and
    duplicate rows count as separate occurrences.
    """
    if not 1 <= min_bytes <= np.iinfo(np.int16).max:
        raise ValueError("min_bytes must be from 1 to 32767")
    windows = ByteWindows(min_bytes)
    texts = documents.select("doc_id", "text")
    anchors_col = make_text_udf(partial(find_anchors, windows), ANCHORS_SCHEMA)(
        "text"
    ).alias("found")
    doc_anchors = store(
        texts.select(document_key(), anchors_col).select("document", "found.*"),
        "anchors",
    )
    suffixes = store(_extract_candidate_suffixes(texts, doc_anchors), "suffixes")
    spans = _find_repeated_spans(suffixes, windows, suffixes_per_bucket).unionByName(
        doc_anchors.select("document", F.inline("periodic"))
    )
    spans_agg = F.collect_set(F.array("start", "end")).alias("spans")
    joined, doc_result = join_document_results(
        texts, spans.groupBy("document").agg(spans_agg)
    )
    deduped_col = make_text_udf(_strip_repeated_spans, DEDUPED_TEXT_SCHEMA)(
        "text", doc_result["spans"]
    )
    return joined.select("doc_id", deduped_col.alias("remainder")).select(
        "doc_id", "remainder.*"
    )


def _extract_candidate_suffixes(texts: DataFrame, doc_anchors: DataFrame) -> DataFrame:
    """Extract the ``suffix`` and the bytes ``before`` it for anchors with a duplicate ``lead``."""
    anchors = doc_anchors.select("document", F.inline("anchors"))
    duplicate_leads = store(
        anchors.groupBy("lead").count().filter(F.col("count") > 1), "recurring-leads"
    )
    candidates = (
        skew_aware_join(anchors, duplicate_leads, "lead", "count")
        .groupBy("document")
        .agg(F.collect_set(F.struct("anchor", "n_before", "n_after")).alias("anchors"))
    )

    def slice_at_anchor(text: Column, entry: Column) -> Column:
        return F.struct(
            entry.anchor.alias("anchor"),
            F.substring(text, entry.anchor - entry.n_before + 1, entry.n_before).alias(
                "before"
            ),
            F.substring(text, entry.anchor + 1, entry.n_after).alias("suffix"),
        )

    slices = evaluate_once(
        F.col("text"),
        lambda text: F.transform("anchors", lambda entry: slice_at_anchor(text, entry)),
    )
    texts = texts.select(document_key(), F.col("text").cast("binary"))
    return join_text_results(texts, store(candidates, "wanted-anchors")).select(
        "document", F.inline(slices)
    )


def _find_repeated_spans(
    suffixes: DataFrame, windows: ByteWindows, suffixes_per_bucket: int
) -> DataFrame:
    """Find the spans of duplicate windows in three passes over progressively fewer suffixes.

    Representatives from the first pass match a bucket boundary after their anchor. There may be
    many of them, so they are reversed and range-partitioned again. Representatives from the second
    pass match a boundary on both sides, leaving only a few per bucket. The final pass partitions
    those by their leading bytes.
    """
    span_dfs = []
    for pass_idx in range(3):
        n_buckets = task_count(
            suffixes.sparkSession, suffixes.count(), suffixes_per_bucket
        )
        if pass_idx < 2:
            salt = F.xxhash64("document", "anchor", F.spark_partition_id())
            buckets = suffixes.withColumn("scatter", salt)
            buckets = buckets.repartitionByRange(n_buckets, "suffix", "scatter").drop(
                "scatter"
            )
        else:
            buckets = suffixes.repartition(
                n_buckets, F.substring("suffix", 1, windows.lead)
            )
        compare = partial(_compare_bucket, windows, pass_idx == 1)
        results = buckets.mapInArrow(
            compare, f"{suffixes.schema.toDDL()}, start int, end int"
        )
        results = store(results, "compared-suffixes")
        span_dfs.append(
            results.filter(F.isnotnull("start")).select("document", "start", "end")
        )
        suffixes = results.filter(F.isnotnull("suffix")).drop("start", "end")
    return reduce(DataFrame.union, span_dfs)


def _compare_bucket(windows: ByteWindows, backwards: bool, batches: Batches) -> Batches:
    """Yield each suffix's duplicate span, plus reversed bytes for boundary representatives."""
    if not (batches := list(batches)):
        return
    bucket = pa.Table.from_batches(batches)
    order, lcp_after = sort_strings(bucket["suffix"].to_pylist())
    bucket = bucket.take(order)
    left_contexts = bucket["before"].to_pylist()
    suffixes = bucket["suffix"].to_pylist()
    order_before, lcp_before = sort_strings(
        [context[::-1] for context in left_contexts]
    )
    rank_before = np.argsort(order_before)
    n_before = np.array(list(map(len, left_contexts)))
    boundary_lcp = np.maximum(
        np.minimum.accumulate(np.append(len(suffixes[0]), lcp_after[1:])),
        np.minimum.accumulate(np.append(lcp_after[1:], len(suffixes[-1]))[::-1])[::-1],
    )

    # All windows sharing an anchor overlap, so the duplicate ones form a single span around it.
    extent_before, extent_after = np.zeros((2, len(order)), np.int32)
    is_representative = np.zeros(len(order), bool)
    for offset in range(windows.slack + 1):
        n_after = windows.length - offset
        group_after = np.cumsum(lcp_after < n_after)
        group_before = np.cumsum(lcp_before < offset)[rank_before]
        _, first_rows, group_ids, group_sizes = np.unique_all(
            group_after * (len(order) + 1) + group_before
        )
        is_duplicate = group_sizes[group_ids] > 1
        extent_before[is_duplicate] = offset
        extent_after[is_duplicate & (extent_after == 0)] = n_after
        is_representative[
            first_rows[
                (boundary_lcp[first_rows] >= n_after) & (n_before[first_rows] >= offset)
            ]
        ] = True

    is_unique = extent_after == 0
    if backwards:
        extent_before, extent_after = (
            extent_after - windows.lead,
            extent_before + windows.lead,
        )
    reversed_before, reversed_suffix = np.full((2, len(order)), None)
    for row in np.flatnonzero(is_representative):
        reversed_before[row] = suffixes[row][windows.lead : boundary_lcp[row]][::-1]
        reversed_suffix[row] = (left_contexts[row] + suffixes[row][: windows.lead])[
            ::-1
        ]
    anchors = bucket["anchor"].to_numpy()
    results = {
        "document": bucket["document"],
        "anchor": bucket["anchor"],
        "before": pa.array(reversed_before, pa.binary()),
        "suffix": pa.array(reversed_suffix, pa.binary()),
        "start": pa.array(anchors - extent_before, mask=is_unique),
        "end": pa.array(anchors + extent_after, mask=is_unique),
    }
    yield from pa.table(results).filter(is_representative | ~is_unique).to_batches()


def _strip_repeated_spans(
    texts: list[bytes], repeated: list[list | None]
) -> list[tuple]:
    results = []
    for text, spans in zip(texts, repeated, strict=True):
        starts, ends = merge_spans(*np.array(spans).T) if spans else ([], [])
        merged_spans = list(zip(starts, ends, strict=True))
        results.append((len(text), merged_spans, remove_spans(text, starts, ends)))
    return results
