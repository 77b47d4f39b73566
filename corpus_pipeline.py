"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a Spark session, the previous stage's output and the source table directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.mixing import mix_sources
from claimloom.llm.packing import assemble_sequences
from claimloom.llm.quality import drop_low_quality
from claimloom.llm.queries import (
    MIX_CONFIG,
    pack_documents,
    build_quality_model,
    read_table,
)
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.runtime import IterationCheckpointer, build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and use it to drop low-quality documents."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row per repetition of a document."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, grouping lexically similar documents."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
