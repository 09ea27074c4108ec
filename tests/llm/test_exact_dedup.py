"""Test the structure of the extendible hash index and compare its results with reference SQL."""

from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from shoptrail.llm import exact_dedup, queries, sql
from shoptrail.llm.exact_dedup import HashIndex
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    load_sample_rows,
)
from tests.support import assert_tables_equal, dataset_path, rows

SKEWED_DOCUMENTS = [
    make_document(n, "Hot" if n % 3 == 0 else f"Text {n % 250}")
    for n in range(100, 700)
]


def _run_reference_sql(corpus):
    with duckdb.connect() as conn:
        conn.register("documents", pa.Table.from_pylist(corpus, DOCUMENTS_SCHEMA))
        return pa.table(conn.sql(sql.EXACT_DUPLICATES))


def test_sample_documents_match_reference(spark, built_ins_only):
    assert_tables_equal(
        queries.exact_duplicates(spark, dataset_path("sf0.01")),
        _run_reference_sql(load_sample_rows("documents")),
    )


def test_overflowing_buckets_split_into_ranges_with_one_file_each(
    spark, tmp_path, as_if_large
):
    corpus = [*EDGE_CASE_DOCUMENTS, *SKEWED_DOCUMENTS]
    index = HashIndex(spark, str(tmp_path), bucket_keys=16).build(
        make_documents_df(spark, corpus)
    )
    assert_tables_equal(index.verdicts(), _run_reference_sql(corpus))

    directory = rows(index.table("directory"), "slot", "bucket", "is_crowded")
    global_depth = len(directory).bit_length() - 1
    assert [slot for slot, _, _ in directory] == list(range(2**global_depth))
    assert {is_crowded for _, _, is_crowded in directory} == {True, False}

    keys_by_bucket = defaultdict(set)
    buckets_by_file = defaultdict(set)
    entries = index.table("buckets").select("bucket", "key", "_metadata.file_name")
    for bucket, key, file_name in rows(entries):
        assert directory[key >> index.key_bits - global_depth][1] == bucket
        keys_by_bucket[bucket].add(key)
        buckets_by_file[file_name].add(bucket)
    assert max(map(len, keys_by_bucket.values())) <= 16
    assert len(buckets_by_file) == len(keys_by_bucket) < len(directory)
    assert all(len(buckets) == 1 for buckets in buckets_by_file.values())


def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_keys=1, key_bits=2)
    assert_tables_equal(
        index.build(make_documents_df(spark, SKEWED_DOCUMENTS)).verdicts(),
        _run_reference_sql(SKEWED_DOCUMENTS),
    )
    entries = rows(index.table("buckets"), "key", "link")
    assert len(set(entries)) == len(entries) and max(link for _, link in entries) > 50


def test_incremental_build_does_not_need_original_documents(spark, tmp_path):
    base, extended = (
        HashIndex(spark, f"{tmp_path}/{n}", bucket_keys=64) for n in (1, 2)
    )
    base.build(make_documents_df(spark, SKEWED_DOCUMENTS[:80]))
    extended.build(make_documents_df(spark, SKEWED_DOCUMENTS[80:]), extends=base)
    assert_tables_equal(extended.verdicts(), _run_reference_sql(SKEWED_DOCUMENTS))
    assert base.table("directory").count() == 1 < extended.table("directory").count()
    with pytest.raises(ValueError, match="same length"):
        HashIndex(spark, f"{tmp_path}/3", key_bits=8).build(
            make_documents_df(spark, []), extends=extended
        )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    corpus = [
        make_document(1, "a"),
        make_document(2, "A"),
        make_document(2, "a"),
        *[make_document(None, "b")] * 2,
    ]
    docs = make_documents_df(spark, corpus)
    deduped_docs = exact_dedup.drop_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert rows(deduped_docs, "doc_id") == [(None,), (2,)]
