import random
from collections import Counter, defaultdict

import pytest

from orderlake.frames import create_local_df
from orderlake.llm.mixing import MixConfig, allocate_copies, cyclic_weights, mix_sources
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    uses_python_udf,
)


def corpus(spark, rows):
    return documents(spark, rows, "source string")


def weights(spark, *rows):
    return create_local_df(spark, rows, "source string, weight double")


def test_weights_cycle_through_sources_in_code_point_order(spark):
    names = ["B", "a", "a10", "a2", "￿", "😀", None]
    input_df = corpus(spark, [(1, "x", name) for name in reversed(names * 2)])
    assert dict(cyclic_weights(input_df, (3, 1, 2)).collect()) == dict(
        zip(names, [3, 1, 2] * 3)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1,500-word budget, "a" is capped at 200. Half of the rest exceeds the 600 cap on "b".
    doc_counts = {"a": 10, "b": 30, "c": 50, "d": 10}
    rows = [
        (n, "w " * 10, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    weights_df = weights(
        spark, ("a", 4.0), ("b", 0.5), ("b", 0.5), ("c", 1.0), ("absent", 9.0)
    )
    result_df = allocate_copies(corpus(spark, rows), weights_df)
    totals_df = result_df.groupBy("source", "source_size", "target").sum("taken")
    assert collect_rows(totals_df) == [
        ("a", 100, 200.0, 200),
        ("b", 300, 600.0, 600),
        ("c", 500, 700.0, 700),
        ("d", 100, 0.0, 0),
    ]
    assert not uses_python_udf(result_df)


def test_all_sources_are_capped_when_budget_exceeds_total_capacity(spark):
    input_df = corpus(spark, [(1, "x y", "a"), (2, "z", "b")])
    result_df = allocate_copies(
        input_df, weights(spark, ("a", 1.0), ("b", 5.0)), MixConfig(volume=9)
    )
    assert collect_rows(result_df.select("doc_id", "target", "taken")) == [
        (1, 4.0, 4),
        (2, 2.0, 2),
    ]


def test_allocation_with_edge_cases_approximates_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["b", "c", None]
    rows = [(n, "w\t" * rng.randint(0, 900), rng.choice(sources)) for n in range(900)]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(900, None, "wordless")]
    input_df = corpus(spark, rows)
    weights_df = cyclic_weights(input_df, (3, 1, 2))
    allocations = allocate_copies(input_df, weights_df).collect()

    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert sort_rows(row[:2] for row in allocations) == sort_rows(sizes)
    by_source = defaultdict(list)
    for row in allocations:
        by_source[row.source].append(row)
    total_target = sum(source_rows[0].target for source_rows in by_source.values())
    assert total_target == pytest.approx(1.5 * sum(size for _, size in sizes))
    for source_rows in by_source.values():
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2
        assert all(row.taken <= 2 * row.size for row in source_rows)

    result_df = mix_sources(input_df.repartition(5), weights_df)
    results = result_df.collect()
    expected = Counter(
        (row.doc_id, repetition)
        for row in allocations
        for repetition in range(row.copies)
    )
    assert Counter((row.doc_id, row.repetition) for row in results) == expected
    assert_preserves_columns(result_df, input_df, results)
    assert collect_rows(
        allocate_copies(input_df, weights_df, MixConfig(seed=1))
    ) != sort_rows(allocations)
