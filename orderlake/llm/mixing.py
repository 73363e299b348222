"""Mix sources according to target weights, with a cap on the epochs per source.

A word budget is split across sources by weight. Any source that would exceed the epoch limit is
capped, and its excess is redistributed by weight until all sources fit. Each document is then
emitted once per full epoch of its source. For the remaining fractional epoch, documents are sampled
in a seeded random order until the target is met. Everything runs as Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import WORD, skew_aware_join, store, text_or_empty
from orderlake.operators.sequences import with_row_numbers

# Split the sampling keys into 2^12 strata, so only the stratum containing the cutoff needs sorting.
STRATUM_SHIFT = 51


@dataclass(frozen=True)
class MixConfig:
    """Budget and sampling settings for a source mix.

    Attributes:
        volume: Word budget, as a multiple of the total input word count.
        max_epochs: Maximum contribution of a source, as a multiple of its own word count.
        seed: Random seed for sampling the fractional epochs.
    """

    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = store(documents.select("source").distinct(), "sources")
    weights = F.lit([float(weight) for weight in cycle])
    return with_row_numbers(sources, [], ["source"], "number").select(
        "source", weights[(F.col("number") % len(cycle)).cast("int")].alias("weight")
    )


def allocate_copies(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's number of ``copies`` in the mix and their total word count (``taken``).

    Also returns ``doc_id``, ``source``, the row's word count (``size``, 0 for null), and its
    source's ``source_size`` and ``target``. A source deviates from its target by at most half a
    document, with duplicate rows sampled as a single unit.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular source. Multiple
    weights for a source are summed, and a source without a positive weight contributes nothing. If
    the budget exceeds the combined caps, every source is capped.
    """
    sizes = _materialize_document_sizes(documents, config)
    return skew_aware_join(
        sizes, _build_sampling_plan(sizes, weights, config), "key", "n_rows"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies()).alias("taken"),
        "key.source",
        _copies().alias("copies"),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate documents per :func:`allocate_copies`, numbering the copies from 0 in ``repetition``.

    An existing ``repetition`` column is overwritten.
    """
    plan = _build_sampling_plan(
        _materialize_document_sizes(documents, config), weights, config
    )
    rows = documents.select(
        F.struct("*").alias("row"), _source_key(), _sampling_key(config)
    )
    return (
        skew_aware_join(rows, plan, "key", "n_rows")
        .filter(_copies() > 0)
        .select(
            "row", F.explode(F.sequence(F.lit(0), _copies() - 1)).alias("repetition")
        )
        .select(F.col("row").withField("repetition", F.col("repetition")).alias("row"))
        .select("row.*")
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_key(config: MixConfig) -> Column:
    """Return a pseudorandom sort key that depends only on the seed, ``doc_id`` and ``text``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 1
    ).alias("draw")


def _copies() -> Column:
    return F.col("epochs") + (F.col("draw") <= F.col("last_draw")).cast("long")


def _materialize_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    return store(
        documents.select("doc_id", _source_key(), _sampling_key(config), size),
        "document-sizes",
    )


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, full ``epochs`` and fractional-epoch cutoff (``last_draw``)."""
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * float(config.max_epochs))
    )
    sources = store(sources, "source-sizes")
    targets = (
        sources.withColumn(
            "target",
            F.least("cap", F.col("weight") * _solve_words_per_weight(sources, config)),
        )
        .withColumn(
            "epochs", F.floor(F.zeroifnull(F.try_divide("target", "source_size")))
        )
        .withColumn("quota", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    plan = targets.join(_find_sampling_cutoffs(sizes, targets), "key", "left").fillna(
        {"last_draw": -1}
    )
    return store(plan.drop("weight", "cap", "quota"), "mix-plan")


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Return the words per unit of weight after redistributing the excess from capped sources."""
    words_per_weight, n_clamped = 0.0, -1
    while True:
        is_clamped = F.col("cap") <= F.col("weight") * words_per_weight
        totals = sources.agg(
            F.count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_clamped, F.col("cap")).otherwise(0.0)).alias("spent"),
            F.sum(F.when(~is_clamped, F.col("weight"))).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return words_per_weight
        n_clamped = totals.n_clamped
        words_per_weight = max(
            words_per_weight,
            (totals.words * config.volume - totals.spent) / totals.free_weight,
        )


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative word count is closest to its ``quota``."""
    sizes = sizes.withColumn("stratum", F.shiftright("draw", STRATUM_SHIFT))
    words, quota = F.col("words"), F.col("quota")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("key").orderBy("stratum")) - words
    )
    cutoff_strata = (
        sizes.groupBy("key", "stratum")
        .agg(F.sum("size").alias("words"))
        .join(targets.select("key", "quota"), "key")
        .withColumn("quota", quota - preceding_words)
        .filter((quota > 0) & (quota <= words))
    )
    cutoff_strata = store(cutoff_strata.drop("words"), "deciding-strata")
    midpoint = F.sum(words).over(Window.partitionBy("key").orderBy("draw")) - words / 2
    last_sampled_key = F.max(F.when(F.col("is_taken"), F.col("draw")))
    return (
        sizes.join(cutoff_strata, ["key", "stratum"])
        .groupBy("key", "quota", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("is_taken", midpoint <= quota)
        .groupBy("key")
        .agg(F.coalesce(last_sampled_key, F.min("draw") - 1).alias("last_draw"))
    )
