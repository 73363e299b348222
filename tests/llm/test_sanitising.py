"""Tests for PII redaction. All addresses, card numbers, phone numbers and names are synthetic."""

import math
import random
import re
from collections import Counter

from orderlake.llm import documents as shared
from orderlake.llm.personal_data import find_mentions
from orderlake.llm.sanitising import sanitise
from tests.compare import sort_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text, uses_python_udf


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *(
        "ada@example.com",
        "a@b.c_d@e.f",
        "x@y",
        "10.0.0.1",
        "256.1.1.1",
        "0001.2.3.4.5",
        "+",
        "1",
    ),
    *(
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "+12345678",
        "@",
        ".",
    ),
    *(" ", " ", " ", "-", "\n", "é😀", "﻿", "word", "9" * 25),
]


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, (kind, *match.span()))
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def sanitise_texts(spark, texts: list[str]) -> list:
    """Sanitise `texts` in a corpus padded with PII-free documents and return the rows for `texts`."""
    clean_texts = [f"Please write to the {generate_text(n, 8)}" for n in range(200)]
    results = (
        sanitise(documents(spark, enumerate(texts + clean_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.spans) for row in results[len(texts) :]] == [
        (t, []) for t in clean_texts
    ]
    return results[: len(texts)]


def test_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=12))) for n in range(300)]
    rows += [rows[0], (None, "ada@example.com"), *edge_case_rows()]
    result_df = sanitise(documents(spark, rows))
    results = result_df.collect()
    actual = [
        (row.doc_id, [tuple(s) for s in row.spans if s.kind != "term"])
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    unchanged_rows = [(row.doc_id, row.text) for row in results if not row.spans]
    assert set(edge_case_rows()) <= set(unchanged_rows) <= set(rows)
    assert not uses_python_udf(result_df)


def test_masking_handles_long_runs_and_overlapping_matches(spark):
    cases = {
        "😀 ada@example.com﻿ 10.0.0.1.": "😀 [EMAIL]﻿ [IP].",
        "Call +44 10.20.30.40 now": "Call [PHONE] now",
        "a" * 300_000 + " " + "7" * 300_000: "a" * 300_000 + " " + "7" * 300_000,
        "bo@x" + ".y" * 100_000 + "!": "[EMAIL]!",
        "é 10.9.8.7, " * 20_000: "é [IP], " * 20_000,
    }
    assert [row.text for row in sanitise_texts(spark, list(cases))] == list(
        cases.values()
    )


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark):
    openings = ["Please write", "Write", "Please", "The", "To", "Write to the"]
    texts = [f"{opening} Zorblat Quix to zq@example.com" for opening in openings]
    results = sanitise_texts(spark, [*texts, "The Zorblat"])
    assert [row.text for row in results] == [
        *(f"{opening} [NAME]  to [EMAIL]" for opening in openings),
        "The [NAME]",
    ]
    assert results[1].spans == [("term", 6, 13), ("term", 14, 18), ("email", 22, 36)]


def test_duplicate_texts_do_not_trigger_redaction_in_other_documents(spark):
    results = sanitise_texts(spark, ["Write to Vexmoor 10.1.2.3"] * 9 + ["The Vexmoor"])
    assert [row.text for row in results] == ["Write to [NAME] [IP]"] * 9 + [
        "The Vexmoor"
    ]


def test_redacts_name_several_sentences_from_its_address(spark):
    body = "Please write to the. " * 30
    closings = ["Please write", "Write", "Please", "The", "To", "Write to the"]
    messages = [
        f"To Zorblat Quix,\n{body}\n{closing} zq@example.com" for closing in closings
    ]
    duplicates = [f"To Vexmoor,\n{body}\n10.1.2.3"] * 9
    results = sanitise_texts(
        spark, [*messages, *duplicates, "The Zorblat", "The Vexmoor"]
    )
    assert [row.text for row in results] == [
        *(f"To [NAME] ,\n{body}\n{closing} [EMAIL]" for closing in closings),
        *[f"To [NAME],\n{body}\n[IP]"] * 9,
        "The [NAME]",
        "The Vexmoor",
    ]


def test_only_valid_matches_delimit_context(spark):
    text = "Quix of 12 Elm, flat 3, paid 4111111111111111 on 4 May, 5555555555554444 on 6 June"
    input_df = documents(spark, [(1, text)]).select(shared.document_key(), "text")
    assert [
        row.context.split()
        for row in find_mentions(input_df, 60).orderBy("start").collect()
    ] == [
        "Quix of 12 Elm, flat 3, paid on 4 May,".split(),
        "on 4 May, on 6 June".split(),
    ]


def test_redacted_terms_match_document_level_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared, "BROADCAST_KEYS", 6)
    rng = random.Random(0)

    def generate_message() -> str:
        person_ids = rng.choices(
            range(25), [1 / (n + 1) for n in range(25)], k=rng.randint(1, 2)
        )
        names = [f"name{n}" for n in person_ids if rng.random() < 0.9] + [
            f"name{rng.randrange(99)}"
        ]
        addresses = [f"box{n}@example.com" for n in person_ids]
        return " ".join([*names, generate_text(rng.randrange(1000), 60), *addresses])

    rows = list(
        enumerate(
            [generate_message() for _ in range(80)]
            + [generate_text(-n, 60) for n in range(120)]
        )
    )
    rows += rows[:3]
    terms = [set(re.findall(r"\w+", text)) for _, text in rows]
    entities = [set(re.findall(r"\S+@\S+", text)) for _, text in rows]
    term_doc_freq, entity_doc_freq = (
        Counter(x for doc_set in doc_sets for x in doc_set)
        for doc_sets in (terms, entities)
    )
    cooccurrences = Counter(
        (t, e)
        for doc_terms, doc_entities in zip(terms, entities)
        for t in doc_terms
        for e in doc_entities
    )
    sensitive_terms = {
        term
        for (term, entity), n in cooccurrences.items()
        if n >= 2
        and 1
        + math.log(n / term_doc_freq[term])
        / math.log(len(rows) / entity_doc_freq[entity])
        >= 0.9
    }
    expected = [
        (doc_id, *word.span())
        for doc_id, text in rows
        for word in re.finditer(r"\S+", text)
        if "@" in text and word[0] in sensitive_terms
    ]
    assert len(expected) > 50
    results = sanitise(documents(spark, rows)).collect()
    actual = [
        (r.doc_id, s.start, s.end) for r in results for s in r.spans if s.kind == "term"
    ]
    assert sorted(span for span in actual if span[0] < 80) == sorted(expected)
