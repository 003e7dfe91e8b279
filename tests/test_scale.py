"""Scalability tests for skew handling, JVM-only plans, and materialization to shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starcast import storage
from starcast.models.forest import MAX_BLOCK_ROWS, get_num_blocks
from starcast.operators.joins import grouped_lookup_join, lookup_join, tiled_join
from starcast.operators.keyed import (
    with_running_total,
    collect_sorted_lists,
    get_top_k_per_key,
)
from starcast.operators.profiling import find_overlapping_entities
from starcast.operators.rating_index import BY_BUSINESS, index_ratings
from starcast.operators.ratings import filter_by_raters_of
from starcast.operators.shortlist import nearest_by_mean
from starcast.operators.similarity import overlaps
from starcast.plans import features, filtering, similarity
from tests.support import (
    get_exchange_metrics,
    get_executed_plan,
    session_settings,
    write_tables,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_skewed_df(spark, n_rows: int, value_col: str):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = make_skewed_df(spark, 1500, "x")
    right_df = make_skewed_df(spark, 900, "y")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_pairs=5000)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_tiled_join_handles_one_sided_skew_and_unmatched_keys(spark):
    left_df = spark.range(6000).selectExpr("id % 2 AS key", "id AS x")
    right_df = spark.range(3002).selectExpr("if(id < 2, 0, 7) AS key", "id AS y")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_pairs=400)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )


def test_grouped_lookup_join_splits_only_oversized_groups(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id div 30) AS owner", "id AS item"
    )
    lookup_df = df.filter("item % 2 = 0").selectExpr("*", "-item AS found")
    loads_df = df.selectExpr("owner", "1")
    joined_df = grouped_lookup_join(
        df, lookup_df, ["owner", "item"], loads_df, tile_pairs=500
    )
    assert sorted(joined_df.collect()) == sorted(
        lookup_join(df, lookup_df, ["owner", "item"]).collect()
    )
    counts_df = (
        joined_df.select("owner", F.spark_partition_id())
        .distinct()
        .groupBy("owner")
        .count()
    )
    partitions_per_owner = dict(counts_df.collect())
    assert partitions_per_owner.pop(0) >= 12 and set(partitions_per_owner.values()) == {
        1
    }


def test_lookup_join_adds_little_shuffle_overhead(spark):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 2).selectExpr("id", "1 AS found")
    with session_settings(spark, NO_BROADCAST):
        lookup_join_bytes, plain_join_bytes = (
            sum(get_exchange_metrics(joined_df, "shuffleBytesWritten"))
            for joined_df in (
                lookup_join(df, lookup_df, "id"),
                df.join(lookup_df, "id", "left"),
            )
        )
    assert lookup_join_bytes < 1.3 * plain_join_bytes


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    df = make_skewed_df(spark, 300_000, "x")
    settings = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, settings):
        means_df = df.groupBy("key").agg(F.avg("x").alias("mean"))
        spread_df = (
            lookup_join(df, means_df, "key")
            .groupBy("key")
            .agg(F.expr("max(x - mean) AS spread"))
        )
        assert "skew=true" in get_executed_plan(spread_df.agg(F.max("spread")))


def test_business_rated_by_all_users_produces_no_pairs(spark):
    # Each user rates "hot" and one business shared with exactly one other user.
    ratings_df = spark.range(60_000).selectExpr(
        "id AS seq",
        "string(id div 2) AS user_id",
        "if(id % 2 = 0, 'hot', string(id div 4)) AS business_id",
        "double(1 + id % 2) AS stars",
    )
    pairs_df = overlaps(index_ratings(ratings_df)).filter("a < b")
    assert pairs_df.groupBy("n_common", "weight").count().collect() == [
        (2, 1.0, 15_000)
    ]


def test_index_ratings_limits_id_duplication_and_assigns_compact_codes(
    spark, monkeypatch
):
    ratings_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS seq",
        "sha2(string(id % 2000), 512) AS user_id",
        "string(id % 1999) AS business_id",
        "3D AS stars",
    )
    materialized_bytes = []

    def materialize_spy(df):
        materialized_df = storage.materialize(df)
        materialized_bytes.append(
            sum(
                storage.total_bytes(spark, file)
                for file in materialized_df.inputFiles()
            )
        )
        return materialized_df

    monkeypatch.setattr("starcast.operators.rating_index.materialize", materialize_spy)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        index = index_ratings(ratings_df)
    codes = [row.entity for row in index.entities.orderBy("user_id").collect()]
    assert max(materialized_bytes) < 30 * 40_000
    assert codes == sorted(set(codes)) and codes[-1] < 3 * 2000


def test_nearest_by_mean_does_not_broadcast_or_shuffle_expanded_rows(spark):
    cells_df = spark.range(3000).selectExpr(
        "0L AS pivot", "id AS entity", "id / 750 AS mean", "3D AS stars"
    )
    nearest_df = nearest_by_mean(cells_df, cells_df, depth=20)
    assert (
        max(get_exchange_metrics(nearest_df, "numOutputRows", "shuffleRecordsWritten"))
        <= 3 * 3000
    )
    neighbours = sorted(
        row.neighbour for row in nearest_df.filter("entity = 100").collect()
    )
    assert neighbours == [-1, -1, *range(59, 141)]


def test_collect_sorted_lists_chunks_hot_key_without_data_loss(spark):
    chunks = sorted(
        collect_sorted_lists(
            make_skewed_df(spark, 900, "x"), ["key"], ["x"], max_entries=70
        ).collect()
    )
    hot_chunks = [[entry.x for entry in row.entries] for row in chunks if row.key == 0]
    assert list(map(len, hot_chunks)) == [70, 70, 70, 70, 20] and sum(
        hot_chunks, []
    ) == list(range(0, 900, 3))
    assert len(chunks) == 5 + 600


def test_filter_by_raters_of_single_business_avoids_shuffle(spark):
    ratings_df = spark.range(90_000).selectExpr(
        "string(id div 3) AS user_id", "string(id % 9000) AS business_id"
    )
    filtered_df = filter_by_raters_of(
        ratings_df, storage.materialize(spark.sql("SELECT '7' AS business_id"))
    )
    assert filtered_df.count() == 30 and "hashpartitioning" not in get_executed_plan(
        filtered_df
    )


def test_overlap_search_avoids_pair_explosion_from_high_volume_users(spark):
    # Two users rate every business, and each pair of adjacent businesses shares three more raters.
    ratings_df = spark.range(50_000).selectExpr(
        "id AS seq",
        "if(id % 5 < 2, string(id % 5), concat(id div 10, '-', id % 5)) AS user_id",
        "string(id div 5) AS business_id",
        "3D AS stars",
    )
    pairs_df = find_overlapping_entities(index_ratings(ratings_df, BY_BUSINESS))
    assert pairs_df.groupBy("n_common", "jaccard").count().collect() == [(5, 1.0, 5000)]


def test_top_k_per_key_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        get_top_k_per_key(make_skewed_df(spark, 900, "x"), ["key"], ["x"], 2, "rank")
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_running_total_spans_multiple_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        totals_df = with_running_total(
            spark.range(1000), [F.desc("id")], F.col("id"), "total"
        )
        assert dict(totals_df.collect()) == {
            n: sum(range(n, 1000)) for n in range(1000)
        }
        assert "SinglePartition" not in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    "job",
    [
        filtering.cf_predict_user,
        similarity.recommend_item_cf_top10,
        features.training_feature_matrix,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_require_no_broadcast_python_udf_or_single_partition(
    spark, small_tables, job
):
    with session_settings(spark, NO_BROADCAST):
        plan = get_executed_plan(job(spark, small_tables))
    assert not re.search(
        "Broadcast|CartesianProduct|Python|Arrow|SinglePartition", plan
    )


def count_full_shuffles(spark, job, data_dir) -> int:
    """Count the shuffles in a job's final plan whose row count equals that of the result."""
    ratings = [
        {
            "user_id": f"u{n % 40}",
            "business_id": f"b{n * n % 29}",
            "stars": 1.0 + n % 7 % 5,
        }
        for n in range(300)
    ]
    tables = write_tables(data_dir, ratings=ratings, score_pairs=ratings[::3])
    with session_settings(spark, NO_BROADCAST):
        result_df = job(spark, tables)
        return get_exchange_metrics(result_df, "shuffleRecordsWritten").count(
            result_df.count()
        )


def test_pair_weights_join_ids_and_means_in_same_shuffles(spark, tmp_path):
    assert count_full_shuffles(spark, filtering.user_pair_weights, tmp_path) == 2


def test_co_ratings_resolve_ids_without_full_shuffle(spark, tmp_path):
    assert count_full_shuffles(spark, filtering.neighbour_co_ratings, tmp_path) == 0


def test_candidates_resolve_ids_without_full_shuffle(spark, tmp_path):
    assert count_full_shuffles(spark, filtering.neighbour_candidates, tmp_path) == 0


def test_top_neighbours_resolve_three_ids_in_two_shuffles(spark, tmp_path, monkeypatch):
    def materialize_top_neighbours(
        *args, top_neighbours=filtering.filtering.top_neighbours
    ):
        return storage.materialize(top_neighbours(*args))

    monkeypatch.setattr(
        filtering.filtering, "top_neighbours", materialize_top_neighbours
    )
    assert count_full_shuffles(spark, filtering.top_user_neighbours, tmp_path) == 2


def test_scans_prune_text_columns_and_push_down_filters(spark, small_tables):
    plan = get_executed_plan(features.training_feature_matrix(spark, small_tables))
    assert not re.search("review_text|tip_text|caption|user_name", plan)
    assert "PushedFilters: [IsNotNull(stars)]" in plan


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**6, 10**12])
def test_training_block_size_is_bounded(n_rows):
    assert n_rows / get_num_blocks(n_rows) <= MAX_BLOCK_ROWS


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        inner_file = storage.materialize(spark.range(3)).inputFiles()[0]
        assert storage.exists(spark, inner_file)
        assert storage.get_shared_root(spark).removeprefix("file:") in inner_file
    assert not storage.exists(spark, inner_file)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
