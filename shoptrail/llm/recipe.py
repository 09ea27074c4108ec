"""Production settings and input tables for corpus preparation.

A corpus is a directory with ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` and ``conversations``,
each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.llm.domains import DomainClassifier, train_domain_classifier
from shoptrail.llm.mixing import MixtureConfig
from shoptrail.llm.packing import SequencePacker

CONTEXT_TOKENS = 4096
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# About half English, with the rest split between other languages and a small share of low-quality
# text. Documents are not upsampled, since the corpus has just been deduplicated.
LOW_QUALITY = "low_quality"
MIXTURE = MixtureConfig(
    {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.03}
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def host() -> Column:
    """Return ``source`` as a proxy for the host, since documents have no URL."""
    return col("source")


def domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the :data:`MIXTURE` domains: one per language, plus low quality."""
    quality_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labelled_docs = docs.select("doc_id", "lang").join(quality_labels, "doc_id")
    return train_domain_classifier(
        docs, labelled_docs.select("doc_id", domain.alias("label"))
    )


def build_packer(tokenizer_dir: str | None = None) -> SequencePacker:
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return SequencePacker(tokenizer_path, EOS_TOKEN_ID, CONTEXT_TOKENS, by_word=True)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(base_dir, name)
