"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages but
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.llm import bpe
from tallybook.llm.exact_dedup import drop_exact_duplicates
from tallybook.llm.quality_classifier import drop_low_quality, fit_quality_model
from tallybook.llm.queries import (
    plan_production_mixture,
    load_production_vocabulary,
    read_table,
    token_digests,
)
from tallybook.llm.simhash import drop_near_duplicates
from tallybook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop low-quality, null, empty and blank texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, toward its target. Rows keep their ids and appear at most twice."""
    return plan_production_mixture(docs).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text), with digests of the ids and the decoded text."""
    tokens_df = bpe.round_trip(docs, load_production_vocabulary())
    return tokens_df.select("doc_id", "source", "token_ids", *token_digests())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet in shared storage between stages."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
