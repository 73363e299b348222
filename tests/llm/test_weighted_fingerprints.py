from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from orderlake.frames import create_local_df
from orderlake.llm.weighted_fingerprints import (
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text, uses_python_udf


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.split())
    right_counts = Counter(right.split())
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    def make_text_pairs(n: int) -> dict[str, tuple[str, str]]:
        shared = generate_text(n, 300)
        return {
            "one term": (f"a{n}", f"a{n} " * 4),
            "same terms": (
                f"a{n} " * 90 + f"b{n} " * 10,
                f"a{n} " * 10 + f"b{n} " * 90,
            ),
            "heavy term": (
                f"{shared} " + f"a{n} " * 2000,
                f"{shared} " + f"a{n} " * 1500,
            ),
            "half": (
                f"{shared} {generate_text(n + 100, 300)}",
                f"{shared} {generate_text(n + 200, 300)}",
            ),
            "nothing": (f"a{n} b{n}", f"c{n}"),
        }

    cases = [
        (case, n, pair) for n in range(100) for case, pair in make_text_pairs(n).items()
    ]
    rows = [(n, text, case) for case, n, pair in cases for text in pair]
    fingerprints_df = compute_weighted_fingerprints(
        documents(spark, rows, "case string"), ["case", "doc_id"]
    )
    pairs_df = fingerprints_df.groupBy("case", "doc_id").agg(
        F.min("fingerprint"), F.max("fingerprint")
    )
    rates_df = pairs_df.groupBy("case").agg(
        F.avg(fingerprint_similarity(pairs_df[2], pairs_df[3]))
    )
    for case, rate in rates_df.collect():
        expected = mean(
            generalised_jaccard(*pair) for name, _, pair in cases if name == case
        )
        assert rate == pytest.approx(expected, abs=0.02), case
    assert not uses_python_udf(rates_df)


def test_equivalent_texts_have_equal_fingerprints_on_edge_cases(spark):
    rows = [*edge_case_rows(), (1, " one\n")]
    fingerprints = compute_weighted_fingerprints(
        documents(spark, rows), n_samples=16
    ).collect()
    by_id = dict(fingerprints)
    assert len(fingerprints) == len(set(rows))
    assert by_id[-1] == by_id[-2] == by_id[-3] != by_id[-4] == by_id[1]
    assert len({row.fingerprint for row in fingerprints}) == 8
    assert all(len(bytes.fromhex(row.fingerprint)) == 64 for row in fingerprints)


def test_empty_input_returns_no_fingerprints(spark):
    fingerprints_df = compute_weighted_fingerprints(documents(spark, []))
    assert (fingerprints_df.columns, fingerprints_df.collect()) == (
        ["doc_id", "fingerprint"],
        [],
    )


def test_similarity_compares_samples_by_position(spark):
    a, b = "0" * 8, "0" * 7 + "1"
    rows = [(a + b, a + b), (a + b, a + a), (a + b, b + a), (a + b, None)]
    result_df = create_local_df(spark, rows, "one string, other string").select(
        fingerprint_similarity("one", "other")
    )
    assert [row[0] for row in result_df.collect()] == [1.0, 0.5, 0.0, None]
