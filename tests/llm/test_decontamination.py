import random
import re

import pytest

from orderlake.frames import create_local_df
from orderlake.llm.decontamination import (
    split_benchmark,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.compare import collect_column, sort_rows, collect_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = [
    (2, generate_text(2, 30)),
    (10, generate_text(2, 14) + " " + generate_text(10, 12)),
    (10, generate_text(11, 10)),
    (3, "Why, oh WHY?"),
    (3, "Why, oh WHY?"),
    (4, "one"),
    (5, "?!"),
    (6, None),
    (None, "nobody asked this"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = (
            [
                item_words[start : start + ngram_size]
                for start in range(len(item_words) - ngram_size + 1)
            ]
            if item_words
            else []
        )
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            matched_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_contamination_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, broadcast_bytes
):
    rng = random.Random(0)

    def sample_excerpt() -> str:
        words = (rng.choice(BENCHMARK_ITEMS)[1] or "").split()[rng.choice([0, 0, 3]) :]
        return rng.choice([" ", ",\n", " -- "]).join(words[: rng.randint(8, 20)])

    rows = [
        (
            n,
            f"{sample_excerpt()} {generate_text(n + 50, rng.randint(0, 2))} {sample_excerpt()}",
        )
        for n in range(60)
    ]
    rows += [(60, "why oh"), (61, "why"), *edge_case_rows()]
    contamination_df = find_contamination(
        documents(spark, rows), benchmark(spark), 10, broadcast_bytes
    )
    assert collect_rows(contamination_df.drop("spans")) == sort_rows(
        reference_contamination(*row) for row in rows
    )


def test_benchmark_chunks_never_exceed_limit_by_a_full_item(spark):
    items = [(n, f"{n:016d}") for n in range(100, 200)]
    benchmark_df = benchmark(spark, items + items[:5])
    chunks = [chunk.collect() for chunk in split_benchmark(benchmark_df, limit=100)]
    # With its id and a separator, each item takes 20 bytes.
    assert max(map(len, chunks)) == 5
    assert sorted(int(row.item_id) for chunk in chunks for row in chunk) == list(
        range(100, 200)
    )


def test_ngram_hash_collision_is_not_a_match(spark):
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    word = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    complement = word.translate(str.maketrans("ab", "ba"))
    input_df = documents(spark, [(1, word), (2, complement)])
    assert collect_column(
        drop_contaminated(input_df, benchmark(spark, [(1, word)])), "doc_id"
    ) == [2]


def test_removes_contaminated_documents_or_spans(spark):
    clean_rows = [row for row in edge_case_rows() if row[1] != "One"]
    input_df = documents(
        spark, [(1, "Été: why -- oh why! Ends with ONE."), *clean_rows]
    )
    for decontaminate, edited_rows in (
        (drop_contaminated, []),
        (cut_contamination, [(1, "Été: ! Ends with .")]),
    ):
        result_df = decontaminate(input_df, benchmark(spark))
        result_rows = result_df.collect()
        assert sort_rows(row[:2] for row in result_rows) == sort_rows(
            clean_rows + edited_rows
        )
        assert_preserves_columns(result_df, input_df, result_rows)


def test_empty_benchmark_matches_nothing(spark):
    contamination_df = find_contamination(
        documents(spark, edge_case_rows()), benchmark(spark, [])
    )
    assert collect_column(contamination_df, "n_hit") == [0] * len(edge_case_rows())
