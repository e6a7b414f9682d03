"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is written as Parquet and read back as the input to the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from yearahead.llm.jobs import (
    compute_mixing_rates,
    build_packing_report,
    read_corpus_table,
)
from yearahead.llm.mixing import resample_corpus, word_count
from yearahead.llm.near_duplicates import drop_near_duplicates
from yearahead.llm.toxicity import drop_toxic, train_toxicity_model
from yearahead.session import build_session, resolve_job_dir
from yearahead.sources.tables import save_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample to the target source weights. Copies keep their document ID."""
    return resample_corpus(docs, compute_mixing_rates(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a 2,048-token sequence."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` table, saving each result under its stage's name."""
    job_dir = resolve_job_dir(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_result(stage(spark, docs, sf_dir), job_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder for the stages' results"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir).show()
