"""Queries that run each operator with production settings on ``documents.parquet`` or ``pages.parquet``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tallybook.llm import bpe, exact_dedup, licenses, mixing, quality_rules
from tallybook.llm.expressions import text_or_empty
from tallybook.llm.html_text import extract_main_text
from tallybook.llm.license_templates import BASE_NAME_TEMPLATES, TEMPLATES
from tallybook.llm.pii import pseudonymise
from tallybook.llm.quality_classifier import classify_quality, fit_quality_model
from tallybook.llm.simhash import find_near_duplicates
from tallybook.llm.substring_dedup import dedup_substrings

VOCABULARY_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
# Anyone can reverse pseudonyms made with the trial secret. For real data, set your own in the session config.
SECRET_SETTING = "spark.tallybook.pseudonym.secret"
TRIAL_SECRET = "for trial runs only"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def plan_production_mixture(docs: DataFrame) -> mixing.Mixture:
    return mixing.plan_mixture(
        docs, mixing.cycling_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = bpe.round_trip(read_table(spark, data_dir), load_production_vocabulary())
    return tokens.select("doc_id", *token_digests())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score and match positions for the three base licences."""
    docs = read_table(spark, data_dir)
    scanned = licenses.scan_licenses(docs, licenses.build_index(docs, TEMPLATES))
    base_template_ids = [TEMPLATES.index(template) for template in BASE_NAME_TEMPLATES]
    all_matches = col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(base_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a model fitted on the same corpus."""
    docs = read_table(spark, data_dir)
    return classify_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    return dedup_substrings(read_table(spark, data_dir).select("doc_id", "text"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, and report the count and kinds of PII in each document."""
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    return pseudonymise(read_table(spark, data_dir), secret).select(
        "doc_id", "text", "n_pii", "pii_kinds"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = find_near_duplicates(read_table(spark, data_dir).select("doc_id", "text"))
    return groups.select("doc_id", fingerprint, "component_id", "group_size", "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a data mixture 1.5 times the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir)
    allocations = plan_production_mixture(docs).allot(docs)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify each group's canonical row."""
    digest = sha2(exact_dedup.normalise_text(text_or_empty()), 256).alias("text_sha256")
    groups = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir).select("doc_id", "text", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it fails a base rule, and whether it passes all rules."""
    metrics = quality_rules.text_metrics(text_or_empty())
    docs = read_table(spark, data_dir).withColumns(metrics)
    metric_cols = {name: col(name) for name in metrics}
    cascade = quality_rules.plan_cascade(
        docs, quality_rules.standard_rules(metric_cols)
    )
    too_short, repetitive = quality_rules.base_rules(metric_cols)
    base_failed = (too_short.broken | repetitive.broken).alias("base_failed")
    return quality_rules.apply_cascade(docs, cascade).select(
        "doc_id", *metrics, base_failed, "kept"
    )
