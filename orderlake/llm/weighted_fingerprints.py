"""Weighted MinHash fingerprints in Spark SQL, using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is treated as a bag of lowercased words weighted by term frequency. The probability that
two fingerprints match at a given position equals the texts' weighted Jaccard similarity: the sum of
the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.documents import WORD, evaluate_once, text_or_empty

N_SAMPLES = 64
HEX_DIGITS_PER_SAMPLE = 8

# The minimum key times the text's total weight follows a standard exponential distribution. It
# exceeds this cutoff once in 10^10 samples, which is rarer than a 32-bit sample hash collision.
SAMPLING_KEY_CUTOFF = 23.0


def compute_weighted_fingerprints(
    documents: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return ``key_cols`` and a ``fingerprint`` of ``8 * n_samples`` hex digits for each text.

    Identical texts have identical fingerprints. Null and blank texts share a fingerprint distinct
    from all others. Rows with the same keys and text are deduplicated. No shuffle is needed if the
    input is already partitioned by a subset of the keys; otherwise only the samples are shuffled.
    """
    key_aliases = [f"key_{idx}" for idx in range(len(key_cols))]
    group_cols = [*key_aliases, "digest"]
    terms = documents.select(
        *(
            F.col(key).alias(name)
            for key, name in zip(key_cols, key_aliases, strict=True)
        ),
        F.xxhash64(text_or_empty()).alias("digest"),
        _weighted_terms(text_or_empty()).alias("terms"),
    ).select(*group_cols, F.inline_outer("terms"))
    # The sampling key depends only on the term and step, so it can be hashed in their place.
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.min("sampling_key")), 32)

    def format_fingerprint(sample_hashes: Column) -> Column:
        sample_indices = F.sequence(F.lit(0), F.lit(n_samples - 1))
        values = F.transform(
            sample_indices,
            lambda idx: F.zeroifnull(F.try_element_at(sample_hashes, idx)),
        )
        hex_values = F.transform(
            values, lambda value: F.lpad(F.hex(value), HEX_DIGITS_PER_SAMPLE, "0")
        )
        return F.lower(F.array_join(hex_values, ""))

    return (
        _sampling_keys(terms, n_samples, seed)
        .groupBy(*group_cols, "sample")
        .agg(sample_hash.alias("winner"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sample", "winner"))).alias(
                "winners"
            )
        )
        .select(*key_aliases, evaluate_once(F.col("winners"), format_fingerprint))
        .toDF(*key_cols, "fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples (0 to 1), or null if either fingerprint is null."""
    sample_pattern = F.lit("." * HEX_DIGITS_PER_SAMPLE)
    left_samples, right_samples = (
        F.regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    return evaluate_once(
        F.zip_with(left_samples, right_samples, lambda a, b: a == b),
        lambda matches: F.array_size(F.array_remove(matches, False))
        / F.array_size(matches),
    )


def _weighted_terms(text: Column) -> Column:
    """Return each distinct word's hash (``term``), count (``weight``) and the ``total`` weight."""

    def run_length_encode(terms: Column) -> Column:
        total = F.size(terms)
        run_starts = F.filter(
            F.sequence(F.lit(0), total - 1),
            lambda idx: ~F.get(terms, idx - 1).eqNullSafe(terms[idx]),
        )
        return evaluate_once(
            run_starts,
            lambda run_starts: F.transform(
                run_starts,
                lambda start, run_idx: F.struct(
                    terms[start].alias("term"),
                    (F.coalesce(F.get(run_starts, run_idx + 1), total) - start).alias(
                        "weight"
                    ),
                    total.alias("total"),
                ),
            ),
        )

    # Treat blank text as a single empty-string word.
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    words = F.when(text.rlike(WORD), words).otherwise(F.lit([""]))
    return evaluate_once(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
        run_length_encode,
    )


def _sampling_keys(terms: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Compute each candidate term's ``sampling_key``. Each ``sample`` selects the minimum key.

    The term and sample determine r and c, drawn from Gamma(2, 1), and a uniform offset. The weight
    is quantised to step t = floor(ln(weight) / r + offset), and the key is
    c / exp(r * (t - offset + 1)).

    Given four uniform variates, r = -ln(u * v), c = -ln(x * y) and offset = -ln(u) / r, which is
    uniform and independent of r. The key then simplifies to c * v * (u * v)^t, which allows most
    terms to be pruned before computing any logarithms.
    """
    salts = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(sample)) for sample in range(n_samples))
    )

    def draw_uniforms(stream: int) -> tuple[Column, Column]:
        bits = F.xxhash64(F.col("term").bitwiseXOR(F.col("salt")).bitwiseXOR(stream))
        high = F.shiftrightunsigned(bits, 32)
        low = bits.bitwiseAND(0xFFFFFFFF)
        return (high + 0.5) * 2.0**-32, (low + 0.5) * 2.0**-32

    weight, u, v, x, y, scale = map(F.col, ["weight", "u", "v", "x", "y", "scale"])
    # Fast path for the factor v * (u * v)^t when t is 0 or 1, which covers nearly all weights.
    fast_scale = F.when(weight * v < 1, v).when(weight * v * u * v < 1, v * u * v)
    fallback_scale = v * F.pow(u * v, F.floor(F.log(u / weight) / F.log(u * v)))
    key_lower_bound = 2 * (1 - x * y) / (1 + x * y) * F.coalesce(scale, u * v / weight)
    key = F.when(
        key_lower_bound * F.col("total") < SAMPLING_KEY_CUTOFF,
        -F.log(x * y) * F.coalesce(scale, fallback_scale),
    )
    candidate_array = F.when(F.isnotnull("candidate"), F.array("candidate"))
    return (
        terms.select("*", F.posexplode(salts).alias("sample", "salt"))
        .withColumns(
            dict(zip("uvxy", [*draw_uniforms(0), *draw_uniforms(1)], strict=True))
        )
        .withColumn("scale", fast_scale)
        .withColumn("candidate", key)
        # Drop nulls with explode: a filter would be pushed down below the projections and
        # recompute the hash for every reference to a variate.
        .withColumn("sampling_key", F.explode(candidate_array))
    )
