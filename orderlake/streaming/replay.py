"""Replay a stored table as a stream to backfill a streaming job."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import storage
from orderlake.operators.lots import target_partition_rows
from orderlake.session import run_concurrently
from orderlake.sources.streams import stream_parquet
from orderlake.workspace import new_scratch_path

NUM_REPLAY_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` batches of similar size by a non-null ``arrival``."""
    with_arrival_df = df.withColumn("_arrival", arrival)
    quantiles = F.percentile_approx(
        "_arrival", [i / num_batches for i in range(1, num_batches + 1)], 100
    )
    bounds = (
        with_arrival_df.agg(F.array_distinct(quantiles).cast("array<string>")).first()[
            0
        ]
        or []
    )
    arrival_type = with_arrival_df.schema["_arrival"].dataType
    bound_conditions = [
        F.col("_arrival") <= F.lit(bound).cast(arrival_type) for bound in bounds[:-1]
    ]
    return [
        with_arrival_df.filter(~arrived_by_start & arrived_by_end).drop("_arrival")
        for arrived_by_start, arrived_by_end in pairwise(
            [F.lit(False), *bound_conditions, F.lit(True)]
        )
    ]


def replay(
    df: DataFrame, arrival: Column, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay ``df`` through a streaming job, restarting the query for each batch.

    All batches are written concurrently, then moved into the job's input directory one at a time.
    """
    spark = df.sparkSession
    root = new_scratch_path(spark, "replay")
    batches = split_by_arrival(df, arrival)
    rows_per_file = target_partition_rows(spark, df.count() // len(batches))
    writes = [
        partial(
            batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet,
            f"{root}/{index}",
        )
        for index, batch_df in enumerate(batches)
    ]
    run_concurrently(spark, writes)
    for index in range(len(batches)):
        stream_df = stream_parquet(spark, f"{root}/inbox", df.schema)
        storage.move(spark, f"{root}/{index}", f"{root}/inbox/{index}")
        start_query(stream_df).awaitTermination()
