"""Build a training data mix from raw documents in five stages.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the
full output of the previous one, which is materialized to shared storage between stages.

Every stage treats null text as empty, treats a null source as a separate source, and passes extra
columns through unchanged. Duplicate rows are kept or dropped together until the near-duplicate
stage deduplicates them. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.documents import store
from orderlake.llm.line_templates import TemplateRules, drop_recurring_lines
from orderlake.llm.mixing import cyclic_weights, mix_sources
from orderlake.llm.quality import drop_low_quality, train_quality_model
from orderlake.llm.queries import SOURCE_WEIGHTS, read_documents
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.session import build_session
from orderlake.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. Without labels, keep all."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, train_quality_model(documents, labels))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines and drop documents that contain nothing else.

    Each such line is kept in its first document, so heavily duplicated text is not lost entirely.
    """
    return drop_recurring_lines(docs, TemplateRules(keep_first=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add a ``repetition`` column."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
