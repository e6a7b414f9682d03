"""Corpus jobs. Each takes a session and a directory of Parquet tables and returns a row-level report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, substring_index

from yearahead.llm import mixing, packing, sharding, token_files, url_filter, warc
from yearahead.llm.near_duplicates import SimilaritySpec, find_near_duplicate_groups
from yearahead.llm.neighbours import NeighbourIndex
from yearahead.llm.toxicity import THRESHOLD, toxicity_score, train_toxicity_model
from yearahead.llm.url_filter import ALLOW, BLOCK, UrlRule
from yearahead.session import resolve_job_dir, materialize
from yearahead.sources.tables import table_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def build_packing_report(
    docs: DataFrame, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = packing.tokenize_and_split(docs, capacity, eos_id)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return build_packing_report(read_corpus_table(spark, data_dir, "documents"))


def compute_mixing_rates(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_rate: float = 2.0,
) -> DataFrame:
    """Compute each source's sampling rate, assigning ``weights`` round-robin."""
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs, size), weights
    )
    return mixing.with_sampling_rates(sources, budget, max_rate)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of 1.5 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mixed = mixing.with_copy_counts(
        doc_sizes, compute_mixing_rates(doc_sizes, col("size"))
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
) -> DataFrame:
    """Shuffle the documents into shards of equal row counts and report the rows written."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = sharding.shuffle_into_shards(docs, n_shards)
    return sharding.write_shards(
        sharded, resolve_job_dir(spark, output_dir, "shards")
    ).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def filter_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on rule matches."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = url_filter.with_rule_matches(pages, rules).withColumn(
        "blocked", col("verdict") == BLOCK
    )
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files and report the records read back."""
    archive_dir = resolve_job_dir(spark, output_dir, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = toxicity_score(spark, train_toxicity_model(docs, labels.filter(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates by five-word shingle similarity and pick one per group to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilaritySpec(threshold))


def store_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, eos_id: int = 2
) -> DataFrame:
    """Write the documents' token ids to compressed files and report the records read back."""
    token_dir = resolve_job_dir(spark, output_dir, "token_ids")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), token_dir, eos_id
    )
    records = token_files.read_token_files(spark, token_dir)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def find_nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter(col("vec_id") % query_stride == 0)
    )
