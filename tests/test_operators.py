"""Tests for the generic operators against plain joins and brute-force implementations."""

import random
from collections import Counter
from itertools import islice

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from covermill.operators import changes, joins
from covermill.operators.expansion import repeat_rows
from covermill.operators.graphs import connected_components, find_roots
from covermill.operators.joins import (
    HotKeys,
    build_pushdown_filter,
    lookup_join,
    bloom_filter_by_keys,
)
from covermill.operators.quantiles import exact_percentiles
from covermill.operators.ranking import (
    assign_surrogate_keys,
    add_row_numbers,
    top_n_per_group,
)
from covermill.operators.upserts import UpsertTable
from covermill.sources.published import PublishedTable
from tests.builders import sorted_rows
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda columns, values: spark.sql(f"VALUES {values} AS rows ({columns})")


@pytest.fixture
def skewed(spark):
    """Return skewed rows: 1/3 are identical, 1/6 have a null key, and the rest span many keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5000)
    value = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(120_000, numPartitions=48).select(
        key.alias("key"), value.alias("value")
    )


def fail_first_task_attempts(df):
    """Return the rows unchanged, but fail each task partway through its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, skewed, how):
    lookup_df = spark.range(4000).select(
        (F.col("id") % 3000).cast("int").alias("key"), "id"
    )
    salted_df = lookup_join(skewed, lookup_df, on=["key"], how=how)
    assert_same_rows(salted_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow())


def test_salting_reduces_partition_skew(spark, no_broadcasts, configure, skewed):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = spark.range(5000).toDF("key")

    def max_partition_fraction(df):
        partition_sizes = [
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(partition_sizes) / sum(partition_sizes)

    assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, lookup_df, on=["key"])) < 1 / 5


def test_salted_join_preserves_rows_after_shuffle_output_loss(
    spark, no_broadcasts, configure, skewed
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = spark.range(5000).toDF("key")
    row_iterator = lookup_join(
        skewed.repartition(16), lookup_df, on=["key"]
    ).toLocalIterator()
    row_counts = Counter(islice(row_iterator, 50_000))

    # Drop the shuffle output so the remaining partitions are computed from rerun map tasks.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert row_counts + Counter(row_iterator) == Counter(skewed.collect())


def test_hot_keys_are_detected_per_join_key_and_only_when_skewed(skewed):
    df = skewed.withColumn("even", F.monotonically_increasing_id() % 500)
    hot_keys = HotKeys(df, ["key"], ["key", "value"], ["even"])
    assert [
        len(hot_keys.slices(keys)) for keys in (["key"], ["key", "value"], ["even"])
    ] == [2, 1, 0]


def test_number_of_hot_keys_is_not_capped(spark, configure, monkeypatch):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    configure("spark.sql.shuffle.partitions", "200")
    df = spark.range(30_000).select((F.col("id") % 1_500).alias("key"))
    assert list(HotKeys(df, ["key"]).slices(["key"]).values()) == [2] * 1_500


def test_bloom_and_pushdown_filters_keep_all_matches_with_few_false_positives(spark):
    df = (
        spark.range(100_000)
        .select(F.nullifzero("id"), F.col("id") % 5)
        .toDF("key", "n")
    )
    keys_df = df.where("n = 0 AND (key < 10000 OR key IS NULL)")
    for filtered_df, max_rows in (
        (
            bloom_filter_by_keys(df, keys_df.withColumn("n", F.col("n").cast("int"))),
            2_050,
        ),
        (df.where(build_pushdown_filter(keys_df)), 20_000),
        (
            df.where(
                build_pushdown_filter(keys_df.where("key < 50 OR key IS NULL"))
            ).union(keys_df),
            2_010,
        ),
    ):
        assert (
            keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= max_rows
        )
    assert df.where(build_pushdown_filter(keys_df.where("key IS NULL"))).count() == 1
    assert df.where(build_pushdown_filter(keys_df.limit(0))).isEmpty()


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), on=["id"], how="full")


def test_repeat_rows_handles_zero_null_and_large_counts(table):
    counts_df = table("n", "(0), (NULL), (1), (65536), (65537), (200000)")
    repeated_df = repeat_rows(counts_df, F.col("n")).groupBy("n").count()
    assert sorted_rows(repeated_df) == [(n, n) for n in (1, 65536, 65537, 200000)]


def test_row_numbers_are_consecutive_after_task_retries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = fail_first_task_attempts(spark.range(5000, numPartitions=4))
    numbered_df = add_row_numbers(df, [F.desc("id")], "number", first=10)
    assert sorted_rows(numbered_df) == [(n, 5009 - n) for n in range(5000)]


@pytest.mark.parametrize(
    ("existing", "first"), [("(41), (7)", 42), ("(-5)", 1), ("(NULL)", 1)]
)
def test_surrogate_keys_are_positive_and_exceed_existing_keys(table, existing, first):
    keyed_df = assign_surrogate_keys(
        table("name", "'b', 'a'"), table("id", existing), "id", ["name"]
    )
    assert sorted_rows(keyed_df) == [("a", first), ("b", first + 1)]


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_per_group_handles_small_and_large_n(spark, size):
    df = spark.range(40_000).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], ["id"], size, "rank")
    assert sorted_rows(top_df) == [(n, n % 2, n // 2 + 1) for n in range(2 * size)]


def test_exact_percentiles_use_nearest_rank_method(table):
    df = table(
        "key, n", "(1, 5), (1, 5), (1, 8), (1, 9), (1, NULL), (NULL, 2), (3, NULL)"
    )
    percentiles_df = exact_percentiles(
        df, ["key"], "n", {"half": 50, "more": 51, "all": 100}
    )
    assert sorted_rows(percentiles_df) == [(None, 1, 2, 2, 2), (1, 4, 5, 8, 9)]


def test_update_from_writes_nulls_and_preserves_unmatched_rows(table):
    target_df = table("key, a, b", "(1, 0, 0), (1, 0, 1), (2, 0, 2), (NULL, 0, 3)")
    source_df = table("key, a", "(1, NULL), (1, NULL), (NULL, 5), (9, 1), (9, 2)")
    updated_df = changes.update_from(target_df, source_df, ["key"])
    assert sorted_rows(updated_df, "b", "a") == [(0, None), (1, None), (2, 0), (3, 0)]


def test_update_from_raises_on_conflicting_source_rows(table):
    source_df = table("key, a", "(1, NULL), (1, 2)")
    with pytest.raises(PySparkException, match="conflicting updates"):
        changes.update_from(table("key, a", "(1, 0)"), source_df, ["key"]).collect()


def test_update_where_evaluates_assignments_against_original_row(table):
    swap = {"a": F.col("b"), "b": F.col("a")}
    updated_df = changes.update_where(
        table("a, b", "(1, 2), (NULL, 4)"), F.col("a") == 1, swap
    )
    assert sorted_rows(updated_df) == [(None, 4), (2, 1)]


def test_fill_missing_sets_audit_columns_only_on_filled_rows(table):
    target_df = table(
        "key, n, user", "(1, NULL, 'old'), (2, 7, 'old'), (3, NULL, 'old')"
    )
    source_df = table("key, n", "(1, 5), (1, 4), (2, 1), (3, NULL)")
    filled_df = changes.fill_missing(target_df, source_df, "key", "n", {"user": "new"})
    assert sorted_rows(filled_df) == [(1, 4, "new"), (2, 7, "old"), (3, None, "old")]


def test_append_with_defaults_fills_missing_columns_and_rejects_unknown_columns(table):
    target_df = table("a, b, c", "(1, 'x', 'y')")
    source_df = table("a", "(2)")
    appended_df = changes.append_with_defaults(target_df, source_df, {"c": "default"})
    assert sorted_rows(appended_df) == [(1, "x", "y"), (2, None, "default")]
    with pytest.raises(ValueError, match="no column d"):
        changes.append_with_defaults(target_df, source_df, {"d": 1})


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_small_upserts_do_not_rewrite_base_files(
    spark, table, output_dir, configure, monkeypatch, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(UpsertTable, "MAX_PARTS", 3)
    target = UpsertTable(PublishedTable(spark, output_dir), ["key"], rank=["n"])
    base_df = spark.range(50_000).select(
        F.col("id").cast("int").alias("key"), F.lit(5).alias("n")
    )
    target.upsert(base_df)
    base_files = set(target.table.read().inputFiles())
    steps = [
        (base_df.limit(0), 1, [(0, 5)]),
        (table("key, n", "(0, 4), (NULL, 1)"), 2, [(None, 1), (0, 5)]),
        (table("key, n", "(0, 6), (0, 7), (NULL, 3)"), 3, [(None, 3), (0, 7)]),
        (table("key, n", "(-1, 0), (NULL, 2)"), 2, [(None, 3), (-1, 0), (0, 7)]),
    ]
    for updates_df, num_parts, expected in steps:
        target.upsert(updates_df)
        assert len(target.table.parts) == num_parts and base_files <= set(
            target.table.read().inputFiles()
        )
        assert sorted_rows(target.read(table("key", "(NULL), (-1), (0)"))) == expected

    target.upsert(base_df.withColumn("n", F.lit(9)))
    assert len(target.table.parts) == 1
    assert sorted_rows(target.read().where("key <= 0 OR key IS NULL")) == [
        (None, 3),
        (-1, 0),
        (0, 9),
    ]


def test_connected_components_handles_long_path_large_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(2, 3000)]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ] * 2
    components = {}
    for a, b in edges:
        if a != b:
            smaller, larger = sorted(
                (components.setdefault(n, {n}) for n in (a, b)), key=len
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))

    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert labels.keys() == components.keys()
    for component in {
        id(component): component for component in components.values()
    }.values():
        [label] = {labels[node] for node in component}
        assert label in component


def test_find_roots_handles_long_chains_branches_and_cycles(spark):
    rng = random.Random(1)
    parents = {0: None, **{n: n - 1 for n in range(1, 260)}}
    parents |= {n: 300 + (n + 1) % 64 for n in range(300, 370)} | {400: 400}
    parents |= {n: rng.choice([None, *range(500, 720)]) for n in range(500, 700)}

    def resolve_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return "resolved" if parents[node] is None else "broken", node, depth
            node = parents[node]
        return "cycle", None, None

    rows = [("one", *edge) for edge in parents.items()] + [
        ("other", 705, None),
        ("other", 1, 0),
    ]
    nodes_df = spark.createDataFrame(rows, "scope string, node long, parent long")
    expected = [
        ("one", n, *resolve_root(n))
        for n, parent in parents.items()
        if parent is not None
    ]
    assert sorted_rows(find_roots(nodes_df, ["scope"])) == [
        *expected,
        ("other", 1, "broken", 1, 0),
    ]
