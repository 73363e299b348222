import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlake.llm import documents as shared
from orderlake.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    recurring_templates,
    strip_recurring_lines,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
)


def cells_of(line: str) -> list[tuple]:
    """Return a (leaf key, position, token) tuple for each token in the line."""
    tokens = line.encode().split()
    masked = [None if re.search(rb"[0-9@]", token) else token for token in tokens]
    tokens = masked if any(masked) else tokens
    leaf_key = len(tokens), *tokens[:2]
    return [(leaf_key, pos, token) for pos, token in enumerate(tokens)]


def reference_template_removal(rows: list[tuple]) -> list[tuple]:
    lines = {row: [] if row[1] is None else row[1].split("\n") for row in rows}
    support = Counter(
        cell for row in rows for line in lines[row] for cell in cells_of(line)
    )

    def extract_template(line: str) -> frozenset:
        ranked = sorted(cells_of(line), key=lambda cell: (-support[cell], cell[1]))
        return frozenset(ranked[: math.ceil(7 * len(ranked) / 10)])

    docs_by_template = defaultdict(set)
    for row, doc_lines in lines.items():
        for line in filter(cells_of, doc_lines):
            docs_by_template[extract_template(line)].add(row)
    results = []
    for row in rows:
        removed_indices = [
            n
            for n, line in enumerate(lines[row])
            if len(docs_by_template[extract_template(line)]) >= 5
        ]
        text = "\n".join(
            line for n, line in enumerate(lines[row]) if n not in removed_indices
        )
        results.append(
            (
                row[0],
                len(lines[row]),
                len(removed_indices),
                removed_indices,
                row[1] and text,
            )
        )
    return results


def test_removes_templates_with_variable_fields_and_keeps_prose(spark):
    def make_page_lines(n: int) -> list[str]:
        return [
            f"Posted by {generate_text(n, 1)}{'x' * n} at {n}:41 in the forum",
            "The story " + generate_text(100 + n, 6),
            "",
            f"Page {n} of 60\r",
            f"{n} {n + 1} {n + 2}",
            "Seen in four documents" if n < 4 else generate_text(200 + n, 4),
        ]

    rows = [(n, "\n".join(make_page_lines(n))) for n in range(6)] + [
        (9, "Twice in one\n" * 9)
    ] * 5
    results = strip_recurring_lines(documents(spark, rows)).collect()
    assert {(row.doc_id, tuple(row.removed_lines)) for row in results} == {
        *((n, (0, 3)) for n in range(6)),
        (9, ()),
    }
    assert collect_rows(recurring_templates(documents(spark, rows))) == [
        ("Page <*> of <*>", 6, 6),
        ("Posted by <*> at <*> in the <*>", 6, 6),
    ]


def test_skewed_leaf_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared, "BROADCAST_KEYS", 6)
    rng = random.Random(0)

    def generate_line() -> str:
        n_words = rng.choice([0, 1, 3, 5, 5, 5, 8, 38])
        words = rng.choices(
            ["la", "de", "x1", "a@b", "mo", "pi"], [40, 9, 3, 1, 2, 2], k=n_words
        )
        return " ".join(["in the"] * rng.randint(0, 1) + words)

    rows = [
        (n, "\n".join(generate_line() for _ in range(5))) for n in range(80)
    ] + edge_case_rows()
    expected = reference_template_removal(rows)
    assert 50 < sum(row[2] for row in expected) < 350
    assert collect_rows(strip_recurring_lines(documents(spark, rows))) == sort_rows(
        expected
    )


def test_keep_first_retains_first_occurrence_and_drops_emptied_documents(spark):
    rows = [(n, "All rights reserved") for n in range(5)] + [
        (5, "All rights reserved\nMine")
    ]
    input_df = documents(spark, rows + edge_case_rows()).withColumn(
        "n_chars", F.lit(0).cast("long")
    )
    result_df = drop_recurring_lines(input_df, TemplateRules(keep_first=True))
    results = result_df.collect()
    assert sort_rows(row[:2] for row in results) == sort_rows(
        [rows[0], (5, "Mine"), *edge_case_rows()]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in results
    )
    assert_preserves_columns(result_df, input_df, results)


def test_long_line_allows_30_percent_variable_tokens_at_any_position(spark):
    def make_line(n_words: int, variable_positions: range, value: str) -> str:
        words = generate_text(n_words, n_words).split()
        return " ".join(
            value if pos in variable_positions else word
            for pos, word in enumerate(words)
        )

    line_specs = [
        (60, range(5, 60, 12)),
        (100, range(9, 99, 3)),
        (101, range(9, 101, 3)),
    ]
    rows = [
        (n, "\n".join(make_line(*spec, "X" * (n + 1)) for spec in line_specs))
        for n in range(5)
    ]
    expected = reference_template_removal(rows)
    assert [row[3] for row in expected] == [[0, 1]] * 5
    assert collect_rows(strip_recurring_lines(documents(spark, rows))) == sort_rows(
        expected
    )
    templates = collect_rows(recurring_templates(documents(spark, rows)))
    assert len(templates) == 2
    assert (make_line(*line_specs[1], "<*>"), 5, 5) in templates
