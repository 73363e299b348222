"""Detect boilerplate lines by mining templates with a fixed-depth parse tree (He et al., ICWS 2017).

Each line is routed to a leaf by its token count and then its leading tokens. Tokens containing a
digit or an ``@`` are masked as variables up front. A line's template keeps the tokens that are most
frequent within its leaf and replaces the rest with wildcards:

    Posted by Ada at 10:41 in the garden   ─►   Posted by <*> at <*> in the <*>

The tree is never built in memory. Its nodes are aggregation keys, so a leaf can be of any size and
the templates do not depend on line order. A first pass over token segments prunes the leaves that
cannot contain a recurring template; the remaining leaves are processed token by token.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    GOLDEN_RATIO_64,
    LINE_FEED,
    IS_NON_WHITESPACE,
    RollingHash,
    byte_lookup_table,
    concat_texts,
    to_list_array,
    mix64,
    positions_within_groups,
    prefix_sums,
    find_true_runs,
    to_struct_array,
    make_text_udf,
)
from orderlake.llm.documents import (
    WORD,
    join_document_results,
    evaluate_once,
    document_key,
    skew_aware_join,
    join_text_results,
    bloom_prefilter,
    store,
    columns_with_text,
)

VARIABLE_CHARS = "0123456789@"
IS_VARIABLE_BYTE = byte_lookup_table(VARIABLE_CHARS.encode())
PARSED_LINES_SCHEMA = (
    "array<struct<line: int, leaf: long, shape: long, fields: array<int>>>"
)


@dataclass(frozen=True)
class TemplateRules:
    """Criteria for classifying a line as boilerplate.

    Attributes:
        min_documents: Minimum number of distinct documents a template must occur in.
        leading_tokens: Number of leading tokens that, with the token count, select a line's leaf.
        similarity: Fraction of a line's tokens that its template keeps.
        keep_first: Whether to keep a template's lines in the document with the lowest ID (nulls
            first), so that duplicate documents are not all emptied.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    keep_first: bool = False


def strip_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and cleaned ``text`` per row.

    Lines are split on line feeds and numbered from 0. Blank lines are always kept. A null text has
    no lines and stays null. Repeats within a document and duplicate rows count as one document.
    """
    joined, boilerplate = join_document_results(
        documents, _find_recurring_lines(documents, rules)
    )
    removed = F.coalesce(boilerplate["lines"], F.array().cast("array<int>"))
    n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
    return joined.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        removed.alias("removed_lines"),
        _remove_lines(boilerplate["lines"]).alias("text"),
    )


def drop_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the documents with their text cleaned as in :func:`strip_recurring_lines`.

    Documents containing only boilerplate are dropped. Those that were already null or blank are kept.
    """
    joined, boilerplate = join_document_results(
        documents, _find_recurring_lines(documents, rules)
    )
    text = _remove_lines(boilerplate["lines"])
    return joined.filter(boilerplate.isNull() | text.rlike(r"\S")).select(
        columns_with_text(documents, text)
    )


def recurring_templates(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each boilerplate ``template`` with its ``n_documents`` and ``n_lines``.

    Templates are rendered for manual review, with ``<*>`` in place of each variable token.
    """
    occurrences, templates = _find_template_occurrences(documents, rules)
    examples = (
        occurrences.filter(F.col("document") == F.col("first"))
        .groupBy("template", "document", "n_documents", "n_lines")
        .agg(F.min("line").alias("line"), F.min_by("shape", "line").alias("shape"))
        .join(templates.select("shape", "kept"), "shape")
    )

    def render_template(tokens: Column) -> Column:
        def render_tokens(
            positions: Column, render: Callable[[Column], Column]
        ) -> Column:
            return F.transform(
                positions,
                lambda pos: F.struct(pos.alias("at"), render(pos).alias("text")),
            )

        constant = F.filter(
            "kept", lambda pos: ~tokens[pos].rlike(f"[{VARIABLE_CHARS}]")
        )
        variable = F.array_except(F.sequence(F.lit(0), F.size(tokens) - 1), constant)
        parts = render_tokens(constant, lambda pos: tokens[pos]), render_tokens(
            variable, lambda _: F.lit("<*>")
        )
        return F.array_join(F.sort_array(F.concat(*parts))["text"], " ")

    texts = join_text_results(
        documents.select(document_key(), "text"), store(examples, "template-examples")
    )
    tokens = F.regexp_extract_all(F.split("text", "\n")[F.col("line")], F.lit(WORD), 0)
    return texts.select(
        evaluate_once(tokens, render_template).alias("template"),
        "n_documents",
        "n_lines",
    )


def _find_recurring_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each ``document`` containing boilerplate, with the affected line numbers in ``lines``."""
    occurrences, _ = _find_template_occurrences(documents, rules)
    if rules.keep_first:
        occurrences = occurrences.filter(F.col("document") != F.col("first"))
    line_numbers = F.sort_array(F.collect_set("line")).alias("lines")
    return store(occurrences.groupBy("document").agg(line_numbers), "recurring-lines")


def _find_template_occurrences(
    documents: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Find the lines matching each recurring ``template``, with its counts and ``first`` document.

    Returns these occurrences and the shape-to-template mapping from :func:`_mine_templates`.
    """
    leaves = store(_find_candidate_leaves(documents, rules), "undecided-leaves")
    lines = store(
        bloom_prefilter(
            _explode_parsed_lines(documents, rules, pooled=False), leaves, "leaf"
        ),
        "parsed-lines",
    )
    templates = store(_mine_templates(lines, rules), "line-templates")
    occurrences = skew_aware_join(
        lines.select("shape", "document", "line"), templates, "shape", "n_lines"
    )
    occurrences = store(
        occurrences.select("template", "shape", "document", "line"), "template-uses"
    )
    recurring = (
        occurrences.groupBy("template", "document")
        .count()
        .groupBy("template")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("count").alias("n_lines"),
            F.min("document").alias("first"),
        )
        .filter(F.col("n_documents") >= rules.min_documents)
    )
    recurring = store(recurring, "recurring-templates")
    return skew_aware_join(occurrences, recurring, "template", "n_lines"), templates


def _explode_parsed_lines(
    documents: DataFrame, rules: TemplateRules, pooled: bool
) -> DataFrame:
    parse_udf = make_text_udf(
        lambda texts: _parse_lines(texts, rules, pooled), PARSED_LINES_SCHEMA
    )
    return documents.select(document_key(), F.inline(parse_udf("text")))


def _find_candidate_leaves(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each ``leaf`` that may contain a recurring template.

    Each line is split into more segments than the number of tokens its template omits. By the
    pigeonhole principle, at least one segment stays intact and recurs wherever the template does.
    """
    lines = store(
        _explode_parsed_lines(documents, rules, pooled=True).select("leaf", "fields"),
        "pooled-lines",
    )
    is_frequent = F.col("count") >= rules.min_documents
    leaves = store(lines.groupBy("leaf").count().filter(is_frequent), "line-leaves")
    segments = bloom_prefilter(lines, leaves, "leaf").select(
        "leaf", F.explode("fields").alias("run")
    )
    return (
        segments.groupBy("leaf", "run")
        .count()
        .filter(is_frequent)
        .select("leaf")
        .distinct()
    )


def _mine_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``n_lines``, the ``template`` and the ``kept`` token positions for each line ``shape``.

    A template cannot be more frequent than any of its tokens, so shapes with too few frequent
    tokens are pruned early.
    """
    shapes = lines.groupBy("leaf", "shape", "fields").agg(F.count("*").alias("n_lines"))
    n_kept = F.ceil(F.round(F.size("fields") * rules.similarity, 9)).cast("int")
    tokens = (
        store(shapes, "line-shapes")
        .select(
            "leaf", "shape", "n_lines", n_kept.alias("n_kept"), F.posexplode("fields")
        )
        .select(
            "shape",
            "n_lines",
            "n_kept",
            "pos",
            F.xxhash64("leaf", "pos", "col").alias("cell"),
        )
    )
    frequent_tokens = (
        tokens.groupBy("cell")
        .agg(F.sum("n_lines").alias("support"))
        .filter(F.col("support") >= rules.min_documents)
    )
    ranked_tokens = F.sort_array(
        F.collect_list(F.struct(-F.col("support"), "pos", "cell"))
    )
    constant_tokens = F.slice("cells", 1, F.col("n_kept"))
    return (
        skew_aware_join(
            tokens, store(frequent_tokens, "common-fields"), "cell", "support"
        )
        .groupBy("shape", "n_lines", "n_kept")
        .agg(ranked_tokens.alias("cells"))
        .filter(F.size("cells") >= F.col("n_kept"))
        .select(
            "shape",
            "n_lines",
            F.xxhash64(F.sort_array(constant_tokens["cell"])).alias("template"),
            F.sort_array(constant_tokens["pos"]).alias("kept"),
        )
    )


def _parse_lines(
    texts: list[bytes], rules: TemplateRules, pooled: bool
) -> pa.ListArray:
    """Return the line number and the leaf, whole-line and field hashes of each non-blank line.

    Fields are single tokens or, if ``pooled``, evenly sized segments after the leading tokens.
    """
    data, bounds = concat_texts(texts)
    starts, ends = find_true_runs(IS_NON_WHITESPACE[data])
    line_starts = np.append(0, np.flatnonzero(data == LINE_FEED) + 1)
    n_tokens = np.diff(np.searchsorted(starts, line_starts))
    lines = np.flatnonzero(n_tokens)
    n_tokens = n_tokens[lines]
    offsets = prefix_sums(n_tokens)[:-1]

    token_hashes = RollingHash(data).of(starts, ends)
    is_variable = np.logical_or.reduceat(IS_VARIABLE_BYTE[data], starts)
    # A line with only variable tokens is treated as data and matches only its duplicates.
    token_hashes[
        is_variable
        & ~np.repeat(np.logical_and.reduceat(is_variable, offsets), n_tokens)
    ] = 0
    hash_sums = prefix_sums(
        mix64(
            token_hashes
            + positions_within_groups(n_tokens).astype(np.uint64) * GOLDEN_RATIO_64
        )
    )
    n_leading = np.minimum(n_tokens, rules.leading_tokens)
    leading_hashes = hash_sums[offsets + n_leading] - hash_sums[offsets]

    if pooled:
        n_fields = n_tokens - np.floor(n_tokens * rules.similarity).astype(np.int64) + 1
        layout = offsets + n_leading, n_tokens - n_leading, n_fields
        offset, size, n_segments = (np.repeat(values, n_fields) for values in layout)
        pos = positions_within_groups(n_fields)
        fields = (
            hash_sums[offset + (pos + 1) * size // n_segments]
            - hash_sums[offset + pos * size // n_segments]
        )
    else:
        n_fields, fields = n_tokens, np.diff(hash_sums)

    first_lines = np.searchsorted(line_starts, bounds)
    text_bounds = np.searchsorted(lines, first_lines)
    parsed = to_struct_array(
        line=lines - np.repeat(first_lines[:-1], np.diff(text_bounds)),
        leaf=mix64(leading_hashes + n_tokens.astype(np.uint64)).view(np.int64),
        shape=(hash_sums[offsets + n_tokens] - hash_sums[offsets]).view(np.int64),
        fields=to_list_array(fields.astype(np.int32), prefix_sums(n_fields)),
    )
    return to_list_array(parsed, text_bounds)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        evaluate_once(F.split("text", "\n"), join_remaining)
    )
