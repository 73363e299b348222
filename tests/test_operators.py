"""Test skew-resistant operators against plain Python reference implementations."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from orderlake.frames import create_local_df
from orderlake.operators.clipping import clip_outliers
from orderlake.operators.components import connected_components
from orderlake.operators.cooccurrence import count_cooccurrences, rank_items
from orderlake.operators.lots import (
    DAY_SALTS,
    MIN_LOT_ROWS,
    repartition_by_salted_day,
    repartition_by_day_if_scattered,
)
from orderlake.operators.merge import merge_rows
from orderlake.operators.ranking import sample_groups
from orderlake.operators.sequences import with_previous, with_row_numbers
from tests.builders import MON
from tests.compare import assert_same_rows, collect_column, sort_rows, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GROUP_SIZES = {"large": 200, None: 30, "single": 1, "small": 4}


def count_rows_per_partition(df) -> list[int]:
    return list(Counter(collect_column(df, F.spark_partition_id())).values())


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    rows = [
        (group, min(n, 50), n)
        for group, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    df = (
        create_local_df(spark, rows, "g string, v int, n long").drop("n").repartition(5)
    )
    assert collect_rows(with_row_numbers(df, ["g"], ["v"], "n")) == sort_rows(rows)


def test_with_previous_crosses_partitions_but_not_groups(spark):
    rows = [
        (g, n, n - 1 if n else None)
        for g, size in GROUP_SIZES.items()
        for n in range(size)
    ]
    df = (
        create_local_df(spark, rows, "g string, v int, before int")
        .drop("before")
        .repartition(5)
    )
    result_df = with_previous(df, ["g"], ["v"], ["v"]).select("g", "v", "previous.v")
    assert collect_rows(result_df) == sort_rows(rows)


def test_salting_spreads_skewed_day_across_partitions(spark):
    single_day_df = spark.range(1000, numPartitions=DAY_SALTS).withColumn(
        "day", F.lit(MON)
    )
    assert (
        max(count_rows_per_partition(repartition_by_salted_day(single_day_df, "day")))
        <= 500
    )


def test_repartitions_only_when_days_are_scattered_or_parallelism_is_low(spark):
    def is_shuffled(offset, n_partitions: int) -> bool:
        day = F.date_add(F.lit(MON), offset.cast("int"))
        df = spark.range(1000, numPartitions=n_partitions).withColumn("day", day)
        return repartition_by_day_if_scattered(df, "day") is not df

    parallelism = spark.sparkContext.defaultParallelism
    assert not is_shuffled(F.col("id") / 100, parallelism)
    assert is_shuffled(F.col("id") % 10, parallelism)
    assert is_shuffled(F.col("id") / 100, 1)


def test_merge_distributes_skewed_key_without_duplicating_or_losing_rows(spark):
    n_rows = 12 * MIN_LOT_ROWS
    key = F.when(F.col("id") < 2, F.col("id"))
    target_df = spark.range(n_rows).select(key.alias("key"), F.col("id").alias("v"))
    source_df = create_local_df(spark, [(None, 5), (1, 1), (7, 7)], "key long, v long")
    merged_df = merge_rows(target_df, source_df, on=["key"], compare=["v"])
    assert collect_rows(merged_df.groupBy(merged_df.columns).count()) == [
        (None, 5, "kept", 1),
        (None, 5, "updated", n_rows - 3),
        (0, 0, "kept", 1),
        (1, 1, "kept", 1),
        (7, 7, "inserted", 1),
    ]
    assert max(count_rows_per_partition(merged_df)) < 0.7 * n_rows


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [f"c{number:03d}" for number in range(150)]
    Random(1).shuffle(chain)
    star = [f"s{number:02d}" for number in range(60)]
    edges = [
        *pairwise(chain),
        *((leaf, star[30]) for leaf in star),
        ("a", "b"),
        ("b", "a"),
    ]
    result_df = connected_components(
        create_local_df(spark, [*edges, ("z", "z")], "a string, b string")
    )
    components = (chain, star, ["a", "b"], ["z"])
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert collect_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("tile_width", [7, 25, 1024])
def test_cooccurrences_match_brute_force_pair_counts(spark, tile_width):
    rng = Random(2)
    groups = [rng.sample(range(60), rng.randint(1, 9)) for _ in range(80)] + [
        range(60),
        [99],
    ]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    members_df = create_local_df(spark, rows, "group int, item int")
    assert collect_rows(
        count_cooccurrences(members_df, rank_items(members_df), 2, tile_width)
    ) == sorted(expected)


def test_clip_outliers_matches_reference_sigma_clipping(spark):
    groups = {
        "nested": [10.0] * 40 + [11.0] * 40 + [30.0, 1e4, 1e11],
        "huge": [1e11 + cents / 4 for cents in range(20)] + [1e11 + 900],
        "constant": [0.1] * 7,
    }

    def sigma_clip(values: list[float], n_passes: int = 0, n_dropped: int = 0) -> tuple:
        mean = fmean(values)
        threshold = 3 * pstdev(values) + 0.001
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if inliers == values:
            return n_passes, len(inliers), n_dropped, min(inliers), mean, max(inliers)
        return sigma_clip(inliers, n_passes + 1, n_dropped + len(values) - len(inliers))

    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = clip_outliers(
        create_local_df(spark, rows, "k string, v double"), "k", "v", 3, 0.001
    )
    assert_same_rows(
        result_df.collect(),
        [(key, *sigma_clip(values)) for key, values in groups.items()],
    )


def test_sampling_is_uniform_over_rows_and_independent_of_partitioning(spark):
    values = ["common"] * 6 + ["twice"] * 2 + ["once", None]
    df = create_local_df(
        spark, [(g, v) for g in range(2000) for v in values], "g int, v string"
    )
    sampled_rows = collect_rows(sample_groups(df, ["g"], 3, seed=1, rank="pick"))

    value_counts = Counter(value for _, value, _ in sampled_rows)
    expected = {value: 2000 * 3 * values.count(value) / len(values) for value in values}
    assert value_counts == pytest.approx(expected, rel=0.1)
    assert all(
        n <= values.count(v)
        for (_, v), n in Counter(row[:2] for row in sampled_rows).items()
    )
    assert (
        collect_rows(sample_groups(df.repartition(3), ["g"], 3, seed=1, rank="pick"))
        == sampled_rows
    )
    assert (
        collect_rows(sample_groups(df, ["g"], 3, seed=2, rank="pick")) != sampled_rows
    )
