"""Detect and remove benchmark contamination in training data.

All word n-grams (windows) of the benchmark items are hashed into a broadcast index. Documents are
scanned without a shuffle, and each hit is verified against the window's text. A word is a run of
ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII only.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    RollingHash,
    byte_lookup_table,
    concat_texts,
    merge_spans,
    positions_within_groups,
    prefix_sums,
    find_true_runs,
    make_text_udf,
    remove_spans,
)
from orderlake.llm.documents import (
    join_document_results,
    document_key,
    quoted_columns,
    store,
    columns_with_text,
)
from orderlake.workspace import unique_suffix

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting index is about five times as large.
BROADCAST_BYTES = 16 << 20
# Average hash bucket size as a fraction of the broadcast limit, chosen so few buckets overflow.
PART_FILL_FACTOR = 0.9
PREFILTER_BITS = 22

IS_WORD_BYTE = byte_lookup_table(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
)

HITS_SCHEMA = "array<struct<first: long, end: long, item_id: string>>"
CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<start: long, end: long>>, remainder binary"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item shorter than ``window_words`` forms
    one window; an item without words forms none. ``n_hit`` counts the words covered by any matching
    window, and ``spans`` gives the runs of those words as UTF-8 byte offsets. ``item_ids`` are
    deduplicated and sorted as strings; items with a null id match but are not listed. Null text
    has no words.

    A benchmark larger than ``broadcast_bytes`` is split into parts, each requiring its own scan.
    """
    scanned_df, result = _scan_documents(
        documents, benchmark, window_words, broadcast_bytes
    )
    field_names = ("n_words", "n_hit", "item_ids", "spans")
    return scanned_df.select(
        "doc_id", *(result[name].alias(name) for name in field_names)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents for which :func:`find_contamination` reports any hit."""
    scanned_df, result = _scan_documents(
        documents, benchmark, window_words, broadcast_bytes
    )
    return scanned_df.filter(result["n_hit"] == 0).select(quoted_columns(documents))


def cut_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the :func:`find_contamination` spans from each text. Null text stays null."""
    scanned_df, result = _scan_documents(
        documents, benchmark, window_words, broadcast_bytes
    )
    return scanned_df.select(
        columns_with_text(
            documents, F.coalesce(result["remainder"].cast("string"), "text")
        )
    )


def split_benchmark(
    benchmark: DataFrame, limit: int = BROADCAST_BYTES
) -> list[DataFrame]:
    """Split items with non-null text into parts exceeding ``limit`` bytes by less than one item."""
    items_df = benchmark.filter(F.isnotnull("text")).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    item_bytes = F.length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= limit:
        return [items_df]
    bucket = F.pmod(
        F.xxhash64("item_id", "text"),
        math.ceil(total_bytes / (PART_FILL_FACTOR * limit)),
    )
    offset = (
        F.sum(item_bytes).over(Window.partitionBy(bucket).orderBy("item_id", "text"))
        - item_bytes
    )
    part = F.concat_ws("-", bucket, F.floor(offset / limit))
    bucketed_df = store(items_df.distinct().withColumn("part", part), "benchmark-items")
    part_ids = sorted(bucketed_df.select("part").distinct().collect())
    return [
        bucketed_df.filter(bucketed_df.part == part_id).drop("part")
        for (part_id,) in part_ids
    ]


class _TokenizedTexts:
    """A batch of texts split into words, with word indices running across the whole batch."""

    def __init__(self, texts: list[bytes]):
        data, self.offsets = concat_texts([text.lower() for text in texts])
        in_word = IS_WORD_BYTE[data]
        self.starts, self.ends = find_true_runs(in_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = RollingHash(RollingHash(data).of(self.starts, self.ends))
        space_delimited = np.where(in_word, data, ord(" "))
        in_word[self.ends] = True
        # Normalised text (each word followed by one space) and each word's offset within it.
        self.normalised = space_delimited[in_word].tobytes()
        self.places = prefix_sums(self.ends - self.starts + 1)


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, with a bitmap prefilter that rejects most non-matches."""

    lengths: np.ndarray
    screen: np.ndarray
    hashes: np.ndarray
    spans: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]
    normalised: bytes

    def items_with(self, window: bytes, digest: np.uint64) -> set[str | None]:
        """Return ids of items containing ``window``, comparing bytes to exclude hash collisions."""
        entries = range(
            self.hashes.searchsorted(digest), self.hashes.searchsorted(digest, "right")
        )
        return {
            self.item_ids[self.items[entry]]
            for entry in entries
            if self.normalised[slice(*self.spans[entry])] == window
        }


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the scanned documents and their result column. The last scan merges earlier hits."""
    *earlier_parts, last_part = _broadcast_windows(
        benchmark, window_words, broadcast_bytes
    )
    df = documents
    earlier_hits = F.lit(None).cast(HITS_SCHEMA)
    if earlier_parts:
        hits_df = reduce(
            DataFrame.union,
            (_materialize_hits(documents, part) for part in earlier_parts),
        )
        document_hits_df = hits_df.groupBy("document").agg(
            F.collect_set("hit").alias("hits")
        )
        df, earlier_result = join_document_results(documents, document_hits_df)
        earlier_hits = earlier_result["hits"]
    col_name = f"contamination_{unique_suffix()}"
    result = make_text_udf(
        partial(_summarise_contamination, last_part), CONTAMINATION_SCHEMA
    )("text", earlier_hits)
    return df.withColumn(col_name, result), F.col(col_name)


def _materialize_hits(documents: DataFrame, windows: Broadcast) -> DataFrame:
    hits_udf = make_text_udf(
        lambda texts: _find_hits(windows, _TokenizedTexts(texts)), HITS_SCHEMA
    )
    return store(
        documents.select(document_key(), F.explode(hits_udf("text")).alias("hit")),
        "window-hits",
    )


def _broadcast_windows(
    benchmark: DataFrame, window_words: int, limit: int
) -> Iterator[Broadcast]:
    for part_df in split_benchmark(benchmark, limit):
        table = part_df.toArrow()
        index = _build_window_index(
            table["item_id"].to_pylist(), table["text"].to_pylist(), window_words
        )
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(index))


def _build_window_index(
    item_ids: list[str | None], texts: list[bytes], window_words: int
) -> _WindowIndex:
    words = _TokenizedTexts(texts)
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    n_windows = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
    starts = words.bounds[item_indices] + positions_within_groups(n_windows)
    ends = starts + lengths[item_indices]
    hashes = words.hashes.of(starts, ends)
    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(hashes)] = True
    order = np.argsort(hashes)
    spans = np.column_stack([words.places[starts], words.places[ends]]).astype(
        np.uint32
    )
    return _WindowIndex(
        lengths=np.unique(lengths[word_counts > 0]),
        screen=prefilter,
        hashes=hashes[order],
        spans=spans[order],
        items=item_indices[order],
        item_ids=item_ids,
        normalised=words.normalised,
    )


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - PREFILTER_BITS)).view(np.int64)


def _find_hits(broadcast: Broadcast, words: _TokenizedTexts) -> list[list[dict]]:
    """Return, for each text, the word ranges ``[first, end)`` covered by each item's windows."""
    index = _WindowIndex(*broadcast.value)
    hits_by_text = [[] for _ in words.bounds[1:]]
    for length in index.lengths:
        hashes = words.hashes.of(slice(None, -length), slice(length, None))
        starts = np.flatnonzero(index.screen[_prefilter_slots(hashes)])
        index_hashes = index.hashes.take(
            index.hashes.searchsorted(hashes[starts]), mode="clip"
        )
        text_indices = words.bounds.searchsorted(starts, "right") - 1
        is_candidate = (index_hashes == hashes[starts]) & (
            starts + length <= words.bounds[text_indices + 1]
        )
        match_cache, last_hits = {}, {}
        for start, text_idx in zip(
            starts[is_candidate], text_indices[is_candidate], strict=True
        ):
            window = words.normalised[
                words.places[start] : words.places[start + length]
            ]
            if window not in match_cache:
                match_cache[window] = index.items_with(window, hashes[start])
            local_start = start - words.bounds[text_idx]
            for item_id in match_cache[window]:
                hit = last_hits.get((text_idx, item_id))
                if hit is None or hit["end"] < local_start:
                    hit = last_hits[text_idx, item_id] = {
                        "first": local_start,
                        "item_id": item_id,
                    }
                    hits_by_text[text_idx].append(hit)
                hit["end"] = local_start + length
    return hits_by_text


def _summarise_contamination(
    windows: Broadcast, texts: list[bytes], earlier: list[list | None]
) -> list[dict]:
    words = _TokenizedTexts(texts)
    results = []
    for text_idx, (text, hits) in enumerate(
        zip(texts, _find_hits(windows, words), strict=True)
    ):
        text_start, text_end = words.bounds[text_idx : text_idx + 2]
        result = {
            "n_words": text_end - text_start,
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
        }
        if hits := hits + (earlier[text_idx] or []):
            word_starts, word_ends = merge_spans(
                *np.array([(hit["first"], hit["end"]) for hit in hits]).T
            )
            byte_starts = (
                words.starts[text_start + word_starts] - words.offsets[text_idx]
            )
            byte_ends = words.ends[text_start + word_ends - 1] - words.offsets[text_idx]
            result |= {
                "n_hit": (word_ends - word_starts).sum(),
                "item_ids": sorted({hit["item_id"] for hit in hits} - {None}),
                "spans": list(zip(byte_starts, byte_ends, strict=True)),
                "remainder": remove_spans(text, byte_starts, byte_ends),
            }
        results.append(result)
    return results
