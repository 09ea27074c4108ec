"""Queries that run each corpus operator on a full table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shoptrail.llm import recipe
from shoptrail.llm.exact_dedup import mark_duplicates
from shoptrail.llm.line_dedup import report_repeated_lines
from shoptrail.llm.mixing import plan_mixture
from shoptrail.llm.quality import evaluate_documents
from shoptrail.llm.recipe import table
from shoptrail.llm.simhash import group_near_duplicates
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.toxicity import train_toxicity_model
from shoptrail.llm.warc import read_archived_pages, write_warc
from shoptrail.storage.scratch import scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), warc_dir)
    return read_archived_pages(spark, warc_dir)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domains and how often it is sampled to reach the target mixture."""
    docs = table(spark, data_dir, "documents")
    classifier = recipe.domain_classifier(docs, table(spark, data_dir, "labels"))
    return plan_mixture(docs, classifier, recipe.MIXTURE)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass."""
    return evaluate_documents(table(spark, data_dir, "documents"), recipe.host())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line from each document."""
    return report_repeated_lines(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The ``held_out`` third is excluded from training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_toxicity_model(
        docs, labels.select("doc_id", col("toxic").alias("label"))
    )
    return model.score(docs).select("doc_id", _is_held_out(), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    model_file = recipe.tokenizer_file(recipe.COUNTING_TOKENIZER)
    return count_tokens(
        table(spark, data_dir, "documents"), model_file, recipe.CONTEXT_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = recipe.build_packer().pieces(table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return mark_duplicates(table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 3
    return bucket.eqNullSafe(1).alias("held_out")
