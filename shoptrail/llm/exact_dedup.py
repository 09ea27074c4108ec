"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if their bytes match after ASCII lowercasing. A text's key is a hash of those
bytes. The leading bits of the key select a directory slot, which points to a bucket: a key range
owned by one task and stored as one file. A bucket with too many keys splits in two, and the
directory doubles so that it can address both halves (Fagin et al., "Extendible Hashing", 1979).
The owning task resolves hash collisions by comparing bytes and chaining texts that differ.

Each duplicate group keeps its largest ``doc_id``, with null as the smallest id. Repeated rows each
count towards ``group_size``. Only built-in Spark functions are used. See
:mod:`shoptrail.llm.documents` for other input edge cases.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from shoptrail.llm.documents import document_key, select_unique_documents, text_or_empty
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialized, scratch_path

# The directory has at most 2 ** MAX_DEPTH slots, which bounds its broadcast size.
# Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index stored as three tables under ``path``.

    * ``directory``: maps each ``slot`` to a ``bucket``. Bucket 1 covers all keys, and bucket b
      splits into 2b and 2b + 1.
    * ``buckets``: one entry per distinct text. ``link`` is its position in the collision chain
      of its ``key``.
    * ``documents``: the key and digest of every indexed row.

    Attributes:
        bucket_keys: A bucket with more distinct keys than this is split.
        key_bits: Key length in bits. Affects collision chain length, but never the result.
    """

    spark: SparkSession
    path: str
    bucket_keys: int = 8192
    key_bits: int = 63

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def build(self, docs: DataFrame, extends: "HashIndex | None" = None) -> "HashIndex":
        """Index ``docs`` together with the contents of the optional base index ``extends``.

        The base index is only read, and its source documents are not needed. ``path`` must be
        new, so a failed build cannot corrupt existing data.
        """
        if extends and extends.key_bits != self.key_bits:
            raise ValueError(
                "an index can only extend one with keys of the same length"
            )
        new_docs = docs.select(
            document_key(), _lower_ascii(text_or_empty()).alias("body")
        )
        new_docs = new_docs.withColumn(
            "key", shiftrightunsigned(xxhash64("body"), 64 - self.key_bits)
        )
        documents = new_docs.select("doc", "key", _text_sha256())
        entries = new_docs.selectExpr(
            "key", "body", "doc.doc_id AS keep_id", "1L AS group_size"
        )
        if extends:
            documents = documents.union(extends.table("documents"))
            entries = entries.union(extends.table("buckets").select(*entries.columns))
        documents.write.parquet(f"{self.path}/documents")
        self._write_buckets(entries, depth=self._write_directory())
        return self

    def verdicts(self) -> DataFrame:
        """Return one row per indexed row, with the id retained for its duplicate group."""
        return self._documents_with_entries().select(
            "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return one ``doc`` per group, even if several case variants share its largest id."""
        retained = self._documents_with_entries().filter("kept")
        return (
            retained.groupBy("key", "text_sha256")
            .agg(F.max("doc").alias("doc"))
            .select("doc")
        )

    def _documents_with_entries(self) -> DataFrame:
        entries = self.table("buckets").select(
            "key", "text_sha256", "keep_id", "group_size"
        )
        joined = lookup_join(self.table("documents"), entries, ["key", "text_sha256"])
        return joined.withColumn("kept", col("doc.doc_id").eqNullSafe(col("keep_id")))

    def _write_directory(self) -> int:
        """Double a one-slot directory until no bucket overflows, write it and return its depth."""
        with materialized(self._heavy_ranges(), "key-ranges") as ranges:
            depth = ranges.filter("is_overfull").agg(F.max("depth") + 1).first()[0] or 0
            overflow_flags = broadcast(ranges.select("bucket", "is_overfull"))
            directory = self.spark.range(1, numPartitions=1).selectExpr(
                "id AS slot", "id + 1 AS bucket", "id AS first_slot"
            )
            for _ in range(depth):
                directory = _double_directory(
                    directory.join(overflow_flags, "bucket", "left")
                )
            skew_flags = broadcast(ranges.select("bucket", "is_crowded"))
            directory = directory.join(skew_flags, "bucket", "left").fillna(
                {"is_crowded": False}
            )
            directory.write.parquet(f"{self.path}/directory")
        return depth

    def _heavy_ranges(self) -> DataFrame:
        """Return candidate buckets that have too many keys or are skewed by duplicate rows."""
        max_depth = min(MAX_DEPTH, self.key_bits)
        leaf_bucket = shiftright("key", self.key_bits - max_depth) + (1 << max_depth)
        return (
            self.table("documents")
            .groupBy(leaf_bucket.alias("finest"))
            .agg(count_distinct("key").alias("keys"), count("*").alias("rows"))
            .withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
            .groupBy(
                "depth", expr(f"shiftright(finest, {max_depth} - depth) AS bucket")
            )
            .agg(
                ((F.sum("keys") > self.bucket_keys) & (col("depth") < max_depth)),
                (F.sum("rows") > 2 * self.bucket_keys),
            )
            .toDF("depth", "bucket", "is_overfull", "is_crowded")
            .filter("is_overfull OR is_crowded")
        )

    def _write_buckets(self, entries: DataFrame, depth: int) -> None:
        """Partition entries by bucket, merge duplicates, chain collisions and write the result."""
        directory = self.table("directory").withColumn(
            "owner", col("first_slot").cast("int")
        )
        with_slot = entries.withColumn("slot", shiftright("key", self.key_bits - depth))
        routed = with_slot.join(broadcast(directory), "slot", "left")
        if not directory.filter("is_crowded").isEmpty():
            # Bucket splits cannot separate duplicates, so pre-aggregate them to limit skew.
            merged = _merge_duplicate_entries(routed.filter("is_crowded"))
            routed = merged.union(
                routed.filter("NOT is_crowded").select(*merged.columns)
            )
        deduplicated = _merge_duplicate_entries(
            routed.repartitionById(1 << depth, col("owner"))
        )
        chain_position = row_number().over(
            Window.partitionBy("owner", "key").orderBy("body")
        )
        chained = deduplicated.select(
            "*", chain_position.alias("link"), _text_sha256()
        ).drop("owner")
        chained.write.parquet(f"{self.path}/buckets")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    return _build_scratch_index(docs).verdicts()


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row of ``docs`` for each group of duplicate texts."""
    return select_unique_documents(docs, _build_scratch_index(docs).survivors())


def _build_scratch_index(docs: DataFrame) -> HashIndex:
    return HashIndex(
        docs.sparkSession, scratch_path(docs.sparkSession, "hash-index")
    ).build(docs)


def _lower_ascii(text: Column) -> Column:
    # lower() is much faster but also changes non-ASCII letters, so use it only on ASCII text.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated).cast("binary")


def _text_sha256() -> Column:
    return sha2("body", 256).alias("text_sha256")


def _double_directory(directory: DataFrame) -> DataFrame:
    """Split each slot in two, pointing to the halves of an overfull bucket or the same bucket."""
    return directory.withColumn("bit", explode(lit([0, 1]))).selectExpr(
        "2 * slot + bit AS slot",
        "if(is_overfull, 2 * bucket + bit, bucket) AS bucket",
        "2 * first_slot + if(is_overfull, bit, 0) AS first_slot",
    )


def _merge_duplicate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("owner", "bucket", "key", "body").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
