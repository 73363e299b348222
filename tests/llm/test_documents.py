from pyspark.sql import functions as F

from orderlake.llm import documents
from tests.compare import collect_column, collect_rows


def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(documents, "BROADCAST_KEYS", 10)
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    input_df = spark.range(0, 6000, numPartitions=8).withColumn("key", skewed_key)
    key_counts_df = documents.store(
        input_df.groupBy("key").count().filter("key != 7"), "test"
    )
    joined_df = documents.skew_aware_join(input_df, key_counts_df, "key", "count")
    assert collect_rows(joined_df) == collect_rows(input_df.join(key_counts_df, "key"))
    assert (
        max(collect_column(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 1500
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(documents, "SIEVE_ROWS", 64)
    input_df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 100)
    candidate_ids = set(
        collect_column(documents.bloom_prefilter(input_df, keys_df, "id"), "id")
    )
    assert candidate_ids.issuperset(range(0, 20_000, 100)) and len(candidate_ids) < 2000
    assert documents.bloom_prefilter(input_df, input_df, "id") is input_df


def test_ensure_parallelism_only_repartitions_inputs_with_few_partitions(spark):
    single_file_df, multi_file_df = (
        documents.store(spark.range(0, 80, 1, n), "test") for n in (1, 8)
    )
    assert documents.ensure_parallelism(multi_file_df) is multi_file_df
    repartitioned_df = documents.ensure_parallelism(single_file_df)
    assert collect_rows(repartitioned_df) == collect_rows(single_file_df)
    assert (
        collect_column(
            repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        == [10] * 8
    )
