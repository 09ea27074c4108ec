"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory described in
:mod:`shoptrail.llm.recipe`. All but the last return the retained documents with their input
columns. Null text is treated as empty, so the first stage drops it. Every stage accepts an empty
DataFrame. See each operator's module for how it handles other edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shoptrail.llm import recipe
from shoptrail.llm.launch import add_location_arguments, run_job
from shoptrail.llm.line_dedup import remove_repeated_lines
from shoptrail.llm.mixing import resample_corpus
from shoptrail.llm.quality import drop_rejected
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.storage.scratch import IterationCheckpointer


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and entire sources whose documents mostly fail."""
    return drop_rejected(docs, recipe.host())


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target mixture. Keep all documents if none is labelled."""
    labels = recipe.table(spark, sf_dir, "labels")
    return resample_corpus(docs, recipe.domain_classifier(docs, labels), recipe.MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents; return each chunk's token ids, CRC32 and sequence position."""
    return (
        recipe.build_packer().pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents, storing each result for the next to read."""
    docs = recipe.table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_job(
        run,
        **vars(
            add_location_arguments(ArgumentParser(description=run.__doc__)).parse_args()
        )
    )
