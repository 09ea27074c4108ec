"""Tests comparing generic operators with brute-force results, using large-table query plans."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from shoptrail.operators import bloom, itemsets
from shoptrail.operators.components import connected_components
from shoptrail.operators.propagation import propagate
from shoptrail.operators.ranking import running_totals, top_per_group
from shoptrail.operators.sequences import consecutive_entries
from shoptrail.operators.skew import heavy_hitters, lookup_join, repartition_by_group
from tests.support import assert_tables_equal, parse_utc, physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def _create_df(spark, values, *column_names):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, zip(*values)))))
    )


def _largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_reduces_skew_and_matches_regular_join(spark, how):
    facts_df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "CASE id % 2 WHEN 0 THEN 7 ELSE nullif(id, 1) END AS key", "id"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert_tables_equal(joined_df, facts_df.join(lookup_df, "key", how))
    assert _largest_partition_share(facts_df.join(lookup_df, "key", how)) > 0.5
    assert _largest_partition_share(joined_df) < 0.3


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1111 = 1 THEN -2 WHEN id < 40000 THEN 0"
        " ELSE id END AS value"
    )
    estimates = dict(
        rows(heavy_hitters(df, {"v": col("value")}, 0.0015), "value", "estimate")
    )
    assert estimates == {
        -1: pytest.approx(800, abs=200),
        0: pytest.approx(39_883, abs=200),
    }


def test_repartition_by_group_assigns_disjoint_partitions(spark):
    df = spark.range(3000).selectExpr("nullif(id % 3, 2) AS group", "id")
    repartitioned_df = repartition_by_group(df, "group", {0: 3, None: 2, 1: 1})
    assert_tables_equal(repartitioned_df, df)
    partition_groups = rows(
        repartitioned_df.select(spark_partition_id(), "group").distinct()
    )
    assert partition_groups == list(enumerate([0, 0, 0, None, None, 1]))


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1 << 20, 1010), (100, 2500), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(bloom, "WORDS", words)
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS a", "string(nullif(id % 3, 0)) AS b"
    )
    keys_df = df.filter("a < 1000 OR a IS NULL")
    candidates = rows(bloom.bloom_filter_rows(df, keys_df, ["a", "b"]))
    assert set(rows(keys_df)) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most_rows


def test_bloom_filter_stays_selective_when_lookup_keys_exceed_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "WORDS", 64)
    candidates = rows(
        bloom.bloom_filter_rows(
            spark.range(20_000), spark.range(19_900, 200_000), ["id"]
        )
    )
    assert (
        candidates[-100:] == rows(spark.range(19_900, 20_000)) and len(candidates) < 200
    )


def test_propagation_with_hub_node_matches_matrix_power(spark):
    rng = np.random.default_rng(5)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.05)
    weights[0, :] = weights[:, 0] = 0.1
    edges = [(*pair, weight) for pair, weight in np.ndenumerate(weights) if weight]

    initial_df = _create_df(spark, [(3, 1.0)], "id", "value")
    result_df = propagate(
        _create_df(spark, edges, "id", "to_id", "weight"), initial_df, ["id"], 7
    )
    expected = np.linalg.matrix_power(weights, 7)[3]
    assert dict(rows(result_df)) == pytest.approx(dict(enumerate(expected)))


def test_running_totals_span_range_partitions_and_break_ties(spark):
    rng = random.Random(1)
    values = sorted((rng.choice([0, 0, rng.randrange(50)]), n) for n in range(500))
    result_df, grand_totals = running_totals(
        _create_df(spark, values, "amount", "id"),
        [asc("amount"), asc("id")],
        {"place": lit(1), "so_far": col("amount")},
    )
    cumulative_sums = list(accumulate(amount for amount, _ in values))
    assert rows(result_df) == [
        (*row, n + 1, cumulative_sums[n]) for n, row in enumerate(values)
    ]
    assert grand_totals == {"place": 500, "so_far": cumulative_sums[-1]}
    assert "SinglePartition" not in physical_plan(result_df)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 2)
    assert rows(top_df, "id", "place") == [(96, 2), (97, 2), (98, 1), (99, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("keys", [3, 500], ids=["hot keys", "no hot key"])
def test_consecutive_entries_across_time_buckets(spark, keys):
    rng = random.Random(2)
    start = parse_utc("1969-12-31 22:00:00")
    timestamps = [start + timedelta(minutes=20 * n) for n in range(12)]
    values = [
        (rng.randrange(keys), rng.choice(timestamps), rng.randrange(2))
        for _ in range(2000)
    ]
    expected = set()
    for key in range(keys):
        entries = sorted({row[1:] for row in values if row[0] == key})
        expected |= {(key, *a, *b) for a, b in pairwise([*entries, (None, None)])}

    pairs_df = consecutive_entries(
        _create_df(spark, values, "key", "time", "tie"), "key", "time", ["tie"]
    )
    flattened_df = pairs_df.select("key", "entry.*", "following.*").toDF(*"abcde")
    assert Counter(rows(flattened_df)) == Counter(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(1999, leaf) for leaf in range(1000, 1200)]
    random_edges = [(rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(70)]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert rows(connected_components(_create_df(spark, edges, "a", "b"))) == expected


def _create_baskets(spark, transactions):
    values = [(f"b{n}", item) for n, items in enumerate(transactions) for item in items]
    return itemsets.Baskets.of(_create_df(spark, values + values[:5], "basket", "item"))


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_frequent_pairs_and_sets_match_brute_force(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(itemsets, "BLOCK_ITEMS", 2)
    monkeypatch.setattr(itemsets, "SMALL_BASKET", 3)
    rng = random.Random(4)
    transactions = [
        sorted(rng.sample(range(-3, 9), rng.randint(1, 5))) for _ in range(40)
    ]
    transactions += [[-2, 1, 7, 8]] * 4
    support_counts = Counter(
        s
        for items in transactions
        for n in range(5)
        for s in combinations(items, n + 1)
    )
    expected = sorted(
        (list(s), n) for s, n in support_counts.items() if n >= min_baskets
    )

    baskets = _create_baskets(spark, transactions)
    assert baskets.count == len(transactions)
    assert rows(itemsets.frequent_sets(baskets, min_baskets)) == expected
    pairs = [(*items, n) for items, n in expected if len(items) == 2]
    assert rows(itemsets.frequent_pairs(baskets, min_baskets)) == pairs


def test_large_basket_counts_toward_support_without_pair_expansion(spark):
    # Generating every item pair for the large basket would produce 20 billion rows.
    large_basket_df = spark.range(200_000).selectExpr("'giant' AS basket", "id AS item")
    small_baskets_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS basket", "id AS item"
    )
    pairs_df = itemsets.frequent_pairs(
        itemsets.Baskets.of(large_basket_df.union(small_baskets_df)), 2
    )
    distance_counts_df = pairs_df.groupBy(col("other") - col("item"), "baskets").count()
    assert rows(distance_counts_df) == [(1, 2, 100_000)]


def test_large_baskets_generate_no_candidates_when_fewer_than_min_support(
    spark, monkeypatch
):
    original_pair_up = itemsets._pair_up
    candidate_counts = []

    def count_pairs(*args):
        candidate_counts.append(original_pair_up(*args).count())
        return original_pair_up(*args)

    monkeypatch.setattr(itemsets, "_pair_up", count_pairs)
    transactions = [range(1000)] * 3 + [[n, n + 1] for n in range(0, 1000, 2)] * 27
    pairs = rows(itemsets.frequent_pairs(_create_baskets(spark, transactions), 30))
    assert pairs == [(n, n + 1, 30) for n in range(0, 1000, 2)]
    assert candidate_counts == [500 * 27]
