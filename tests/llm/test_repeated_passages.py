import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.anchors import ByteWindows, find_anchors
from orderlake.llm.repeated_passages import remove_repeated_passages
from orderlake.llm.suffix_sort import sort_strings
from tests.compare import sort_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text

STRINGS = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 8])).map(b"".join)


def reference_passage_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    def extract_windows(text: bytes) -> list[bytes]:
        return [
            text[offset : offset + window_size]
            for offset in range(len(text) - window_size + 1)
        ]

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for _, text in texts for window in extract_windows(text))
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset, window in enumerate(extract_windows(text)):
            if counts[window] > 1:
                removal_mask[offset : offset + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window_size: int, bucket_suffixes: int
):
    results = remove_repeated_passages(
        documents(spark, rows), window_size, bucket_suffixes
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ]
    assert sort_rows(actual) == sort_rows(reference_passage_removal(rows, window_size))


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1))
def test_sort_strings_returns_order_and_common_prefix_lengths(strings):
    order, prefix_lengths = sort_strings(strings)
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected
    assert list(prefix_lengths) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *expected], expected)
    ]


def test_removes_only_repeated_passages_of_at_least_400_bytes(spark):
    passage = re.sub("[éü]", "y", generate_text(1, 300))
    texts = [
        f"A{passage[:400]}B",
        f"C{passage[:400]}D",
        f"E{passage[500:899]}F",
        f"G{passage[500:899]}H",
        f"é{passage[1000:1500]}ü and ©{passage[1000:1500]}é",
        "x" * 400,
        "y" * 401,
        "ab" * 3000 + generate_text(2, 100),
        "z" * 250,
        "z" * 250,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows()], 400, 30_000
    )


@pytest.mark.parametrize(("size", "bucket_suffixes"), [(1, 500), (16, 40), (40, 15)])
def test_repeats_match_brute_force_across_bucket_boundaries(
    spark, size, bucket_suffixes
):
    rng = random.Random(size)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    # This substring is shorter than a window and in every text, so its suffixes span many buckets.
    common_substring = generate_text(3, 30)[: 3 * size // 4]
    texts = [
        generate_noise(size)
        + common_substring
        + generate_noise(size)
        + generate_noise(3) * rng.randint(0, 20)
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), (120, "q")], size, bucket_suffixes
    )


def test_removes_only_repeated_bytes_from_multi_megabyte_texts(spark):
    text = random.Random(0).randbytes(1_500_000).hex()
    rows = [
        (1, f"<{text}>"),
        (2, f"({text[:2_000_000]}){text[2_000_000:]}"),
        (3, "-" * 2_000_000),
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "kept"
    )
    assert dict(result_df.collect()) == {1: b"<>", 2: b"()", 3: b""}


def test_periodic_text_has_few_anchors():
    results = find_anchors(
        ByteWindows(400), [b"a" * 100_000, b"-=" * 50_000]
    ).to_pylist()
    assert all(
        len(row["anchors"]) <= 3 and len(row["periodic"]) == 1 for row in results
    )
