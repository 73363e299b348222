"""Redact PII and the terms that disclose it (Sánchez and Batet, JASIST 2016).

Masking an address is not enough if a rare name next to it still identifies the person. The
disclosure risk of a term t for a protected entity e is estimated from the corpus as their pointwise
mutual information, normalised by the information content of e:

    disclosure = log(P(e | t) / P(e)) / -log P(e)

P(e) is the fraction of documents that mention e, and P(e | t) is the fraction of documents
containing t that also mention e, at any distance. Disclosure is 1 if t never occurs without e, and
at most 0 if they are unrelated. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import (
    join_document_results,
    evaluate_once,
    document_key,
    skew_aware_join,
    join_text_results,
    bloom_prefilter,
    store,
    text_or_empty,
)
from orderlake.llm.personal_data import (
    PII_TYPES,
    PiiType,
    split_on_matches,
    find_mentions,
    with_spans,
)

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
SPAN_FIELDS = ("start", "rank", "end", "kind", "label")
UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class DisclosureRules:
    """Thresholds that determine when a term is redacted.

    Attributes:
        generalise_at: Minimum disclosure at which a term is replaced with ``[NAME]``, ``[NUMBER]``
            or ``[WORD]``.
        remove_at: Minimum disclosure at which a term is removed with no placeholder.
        min_documents: Minimum number of documents in which a term and an entity must co-occur for
            the pair to be scored.
        min_contexts: Minimum number of distinct contexts for corpus-wide redaction. A sensitive
            term is always redacted in documents containing PII. It is also redacted elsewhere if
            the documents it shares with the entity mention the entity in this many distinct
            contexts, and that count is at least half the number of shared documents. This stops
            duplicate texts and fragments of a PII match from triggering corpus-wide redaction.
        context_chars: Number of characters on each side of an entity that form its context.
    """

    generalise_at: float = 0.9
    remove_at: float = 0.99
    min_documents: int = 2
    min_contexts: int = 3
    context_chars: int = 60


def sanitise(
    documents: DataFrame,
    rules: DisclosureRules = DisclosureRules(),
    pii_types: Sequence[PiiType] = PII_TYPES,
) -> DataFrame:
    """Redact PII and sensitive terms, returning each row's ``doc_id``, ``spans`` and ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by start, then in ``pii_types`` order. Sensitive terms have kind ``term`` and never overlap a
    PII match. Each match is replaced with a placeholder for its kind, such as ``[EMAIL]``, and
    overlapping matches use the first one's placeholder. Null text stays null and has no spans.
    Duplicate rows are preserved, and each counts as a separate document.
    """
    documents = documents.select("doc_id", "text")
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    mentions = store(find_mentions(texts, rules.context_chars, pii_types), "mentions")
    sensitive_terms = store(
        _find_sensitive_terms(texts, mentions, rules), "revealing-terms"
    )
    pii_spans = mentions.withColumn(
        "label", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    term_spans = _find_term_spans(texts, mentions, sensitive_terms, rules).withColumns(
        {"rank": F.lit(len(pii_types)), "kind": F.lit(TERM_KIND)}
    )
    spans = pii_spans.select("document", *SPAN_FIELDS).unionByName(
        store(term_spans, "term-spans")
    )
    joined, doc_result = join_document_results(
        documents, store(_group_spans_by_document(spans), "personal-spans")
    )
    output_spans = F.transform(
        doc_result["spans"],
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined.select(
        "doc_id",
        F.coalesce(output_spans, F.array()).alias("spans"),
        F.when(doc_result.isNull(), F.col("text"))
        .otherwise(_redact_spans(doc_result["spans"]))
        .alias("text"),
    )


def _distinct_terms(text: Column | str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _explode_terms(text: str) -> Column:
    return F.explode(_distinct_terms(text))


def _find_sensitive_terms(
    texts: DataFrame, mentions: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return each sensitive ``term`` with its maximum ``disclosure`` and ``everywhere`` flag."""
    n_documents = texts.count()

    def score_disclosure(n_cooccurrences: Column) -> Column:
        information_content = F.log(n_documents / F.col("with_entity"))
        return 1 + F.try_divide(
            F.log(n_cooccurrences / F.col("with_term")), information_content
        )

    entities = store(
        _find_recurring_entities(mentions, n_documents, rules), "recurring-entities"
    )
    max_entity_freq = F.max("with_entity").alias("with_entity")
    entity_docs = store(
        entities.groupBy("document").agg(max_entity_freq), "entity-documents"
    )
    occurrences = _find_term_occurrences(texts, mentions, entity_docs)
    cooccurring_terms = (
        occurrences.groupBy("term")
        .agg(F.count("*").alias("n_uses"), max_entity_freq)
        .filter(F.col("n_uses") >= rules.min_documents)
    )
    # Prune frequent terms before joining to entities. The upper bound on a term's disclosure
    # assumes it appears in every document that mentions its most frequent co-occurring entity.
    candidates = (
        texts.select(_explode_terms("text").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .join(cooccurring_terms, "term")
        .filter(score_disclosure(F.col("with_entity")) >= rules.generalise_at)
        .drop("with_entity")
    )
    n_cooccurrences = F.col("together")
    n_contexts = F.col("wordings")
    context_hash = F.when(F.col("is_apart"), F.col("wording"))
    has_diverse_contexts = (n_contexts >= rules.min_contexts) & (
        2 * n_contexts >= n_cooccurrences
    )
    return (
        skew_aware_join(
            occurrences.drop("with_entity"),
            store(candidates, "term-counts"),
            "term",
            "n_uses",
        )
        .join(entities.hint("shuffle_hash"), "document")
        .filter(
            score_disclosure(F.least("with_entity", "n_uses")) >= rules.generalise_at
        )
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct(context_hash).alias("wordings"),
        )
        .withColumn("disclosure", score_disclosure(n_cooccurrences))
        .filter(
            (n_cooccurrences >= rules.min_documents)
            & (F.col("disclosure") >= rules.generalise_at)
        )
        .groupBy("term", "with_term")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.bool_or(has_diverse_contexts).alias("everywhere"),
        )
    )


def _find_recurring_entities(
    mentions: DataFrame, n_documents: int, rules: DisclosureRules
) -> DataFrame:
    """Return each recurring entity's documents, with its context hash and document frequency."""
    entity_mentions = mentions.groupBy(
        F.xxhash64("kind", "entity").alias("entity"), "document", "n_rows"
    ).agg(F.min(F.xxhash64(F.lower("context"))).alias("wording"))
    # An entity mentioned in every document has zero information content and cannot be disclosed.
    entity_counts = (
        entity_mentions.groupBy("entity")
        .agg(F.sum("n_rows").alias("with_entity"))
        .filter(F.col("with_entity").between(rules.min_documents, n_documents - 1))
    )
    entity_counts = store(entity_counts, "entity-counts")
    return skew_aware_join(
        entity_mentions.drop("n_rows"), entity_counts, "entity", "with_entity"
    )


def _find_term_occurrences(
    texts: DataFrame, mentions: DataFrame, entity_docs: DataFrame
) -> DataFrame:
    """Explode ``entity_docs`` by distinct ``term``; ``is_apart`` flags terms seen outside PII."""
    mask_spans = _group_spans_by_document(
        bloom_prefilter(mentions, entity_docs, "document").withColumn(
            "label", F.lit(" ")
        )
    )
    entity_texts = join_text_results(texts, entity_docs).join(
        mask_spans.hint("shuffle_hash"), "document"
    )
    vocabularies = entity_texts.select(
        *entity_docs.columns,
        _distinct_terms("text").alias("terms"),
        _distinct_terms(_redact_spans(F.col("spans"))).alias("unmatched"),
    )
    term_groups = F.create_map(
        *(F.lit(True), F.array_intersect("terms", "unmatched")),
        *(F.lit(False), F.array_except("terms", "unmatched")),
    )
    grouped = vocabularies.select(
        *entity_docs.columns, F.explode(term_groups).alias("is_apart", "terms")
    )
    return (
        store(grouped, "entity-terms")
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )


def _find_term_spans(
    texts: DataFrame,
    mentions: DataFrame,
    sensitive_terms: DataFrame,
    rules: DisclosureRules,
) -> DataFrame:
    """Return the sensitive term spans to redact, each with its replacement ``label``."""
    occurrences = texts.select("document", _explode_terms("text").alias("term"))
    pii_docs = mentions.select("document", F.lit(True).alias("is_personal")).distinct()
    term_action = F.struct(
        "term", (F.col("disclosure") >= rules.remove_at).alias("remove")
    )
    affected_docs = (
        skew_aware_join(occurrences, sensitive_terms, "term", "with_term")
        .distinct()
        .join(pii_docs, "document", "left")
        .filter(F.col("everywhere") | F.col("is_personal"))
        .groupBy("document")
        .agg(F.map_from_entries(F.collect_list(term_action)).alias("verdicts"))
    )
    match = F.col("match")
    should_remove = F.try_element_at("verdicts", F.lower(match))
    placeholder = (
        F.when(match.rlike(r"\p{N}"), "[NUMBER]")
        .when(match.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    words = (
        join_text_results(texts, store(affected_docs, "affected-documents"))
        .select(
            "document",
            "verdicts",
            split_on_matches(F.col("text"), TERM_PATTERN).alias("pieces"),
        )
        .select("document", "verdicts", F.inline_outer("pieces"))
        .withColumn(
            "label", F.when(should_remove, "").when(~should_remove, placeholder)
        )
    )
    return (
        with_spans(words, ["document"], ["label"])
        .filter(F.isnotnull("label"))
        .drop("n_rows")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per ``document`` in the format :func:`_redact_spans` expects."""
    sorted_spans = F.sort_array(F.collect_list(F.struct(*SPAN_FIELDS, "covered")))
    return (
        _drop_overlapping_terms(spans)
        .groupBy("document")
        .agg(sorted_spans.alias("spans"))
    )


def _drop_overlapping_terms(spans: DataFrame) -> DataFrame:
    """Drop terms overlapping a PII match and add ``covered``, the maximum end of earlier spans."""
    ordered_window = Window.partitionBy("document").orderBy("start", "rank")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.partitionBy("document").orderBy(
        F.desc("start"), F.desc("rank")
    )
    is_pii = F.col("kind") != TERM_KIND
    overlaps_pii = (
        F.max(F.when(is_pii, F.col("end"))).over(preceding_window) > F.col("start")
    ) | (F.min(F.when(is_pii, F.col("start"))).over(following_window) < F.col("end"))
    return (
        spans.withColumn("overlaps", F.coalesce(overlaps_pii, F.lit(False)))
        .filter(is_pii | ~F.col("overlaps"))
        .withColumn("covered", F.zeroifnull(F.max("end").over(preceding_window)))
    )


def _redact_spans(spans: Column) -> Column:
    """Replace the spans in ``text`` with their labels. Uses UTF-32 for constant-time indexing."""

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(UTF32_BOM), byte_slice), "UTF-32")

        parts = F.transform(
            F.filter(spans, lambda span: span["start"] >= span["covered"]),
            lambda span: F.concat(
                slice_text(span["covered"], span["start"]), span["label"]
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            slice_text(F.array_max(spans["end"]), F.length("text")),
        )

    return evaluate_once(F.encode("text", "UTF-32"), redact)
