"""Helpers for document tables and for joining per-document results back to their rows.

A document table has an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise:

* Null text is treated as empty, and texts are never truncated.
* A document is identified by its id and text together, so null ids and ids shared by several
  texts are safe. Rows with the same id and text are one document and get the same result.
* Other columns may have any name. Reports drop them, and filters pass them through.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    contains,
    first,
    lit,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.storage.scratch import materialize

# Any character except ASCII whitespace (space, and tab through carriage return).
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key(*extra_cols: Column) -> Column:
    """Return the compact, non-null document key ``doc``, which sorts by ``doc.doc_id``."""
    return struct(
        doc_id(), xxhash64(text_or_empty(), *extra_cols).alias("digest")
    ).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``doc`` key and ``text``."""
    return docs.select(document_key(), text_or_empty().alias("text"))


def keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``doc`` key and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def join_document_results(
    keyed_docs: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join the output of :func:`keyed_rows` with results that have one row per ``doc``.

    The results are materialized first, so Spark can broadcast them if they are small, and
    otherwise split the skewed partitions caused by heavily duplicated documents.
    """
    return keyed_docs.join(materialize(results, "findings"), "doc", how)


def select_unique_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per selected ``doc``, combining duplicates before the shuffle."""
    flags = selected_keys.select("doc", lit(True).alias("is_chosen"))
    combined = keyed_rows(docs).unionByName(flags, allowMissingColumns=True)
    merged = combined.groupBy("doc").agg(
        *[first(name, True).alias(name) for name in combined.columns[1:]]
    )
    return merged.filter("is_chosen").select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` of up to ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are ignored. Sampling uses
    a hash of the id, so it is deterministic across runs. Each id contributes one text.
    """
    sampled_labels = labels.select(doc_id(), "label").dropna()
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "label").limit(
        sample_size
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    grouped = texts.join(broadcast(sampled_labels), "doc_id").groupBy("doc_id", "label")
    return grouped.agg(F.min("text").alias("text")).select("text", "label").distinct()


def split_words(text: Column) -> Column:
    """Split a text into whitespace-delimited words, preserving their order."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """Like :func:`split_words`, but keep empty strings between adjacent whitespace characters."""
    # Splitting on a single literal character is over twice as fast as matching each word.
    has_other_whitespace = reduce(
        or_, [text.contains(char) for char in "\n\t\r\x0b\x0c"]
    )
    normalized = when(
        has_other_whitespace, regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(text)
    return split(normalized, " ")


def split_normalized_lines(text: Column) -> Column:
    """Split a text into lines, replacing each whitespace character within them with a space."""
    # Searching bytes is faster, and in UTF-8 these bytes never occur inside another character.
    whitespace_checks = [
        contains(text.cast("binary"), lit(char.encode())) for char in "\t\r\x0b\x0c"
    ]
    normalized = when(
        reduce(or_, whitespace_checks), regexp_replace(text, r"[\x09\x0B-\x0D]", " ")
    )
    return split(normalized.otherwise(text), "\n")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
