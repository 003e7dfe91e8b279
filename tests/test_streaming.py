"""Tests that streaming jobs give exactly-once results regardless of batching or crash timing."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starcast import storage
from starcast.operators import filtering
from starcast.operators.ratings import current_ratings
from starcast.plans import filtering_sql, ratings_sql, streams, streams_sql
from starcast.plans.filtering import load_index, load_unlabelled_pairs
from starcast.schema import PAIR_KEY
from starcast.sources.ingest import LandingZone
from starcast.sources.json_feeds import JSON_FEEDS
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from starcast.streaming import jobs
from starcast.streaming.replay import StreamReplay
from starcast.streaming.sinks import STATE_STORE_SETTINGS, start_aggregate_upsert
from tests.support import assert_matches_sql


@pytest.fixture(params=["before its commit", "after its commit"])
def run_with_crash(request, monkeypatch):
    """Return a runner that replays a table in three batches and crashes on batch two's first write."""
    create_file = storage.create_file

    def crash_on_commit(spark, path, text=""):
        if "/commits/" not in path:
            return create_file(spark, path, text)
        monkeypatch.setattr(storage, "create_file", create_file)
        if request.param == "after its commit":
            create_file(spark, path, text)
        raise RuntimeError("staged crash")

    def run(source_df, start_query):
        replay = StreamReplay(source_df, waves=3)
        for batch_index in range(replay.waves):
            replay.deliver(batch_index)
            if batch_index == 1:
                monkeypatch.setattr(storage, "create_file", crash_on_commit)
                with pytest.raises(StreamingQueryException, match="staged crash"):
                    start_query(*replay.streams).awaitTermination()
            else:
                start_query(*replay.streams).awaitTermination()

    return run


def test_stateful_stream_recovers_from_crash(
    spark, awkward_tables, tmp_path, run_with_crash
):
    matrix_table = StoredTable(spark, str(tmp_path), PAIR_KEY)
    ratings_df = read_table(spark, awkward_tables, "ratings")
    run_with_crash(
        ratings_df,
        lambda stream: start_aggregate_upsert(current_ratings(stream), matrix_table),
    )
    assert_matches_sql(
        matrix_table.read(), ratings_sql.CURRENT_RATING_MATRIX, awkward_tables
    )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_scoring_recovers_from_crash(spark, awkward_tables, tmp_path, run_with_crash):
    predictions_table = StoredTable(spark, str(tmp_path))
    score_fn = partial(filtering.predict, index=load_index(spark, awkward_tables))
    pairs_df = load_unlabelled_pairs(spark, awkward_tables)
    run_with_crash(
        pairs_df, lambda stream: jobs.start_scoring(stream, score_fn, predictions_table)
    )
    assert_matches_sql(
        predictions_table.read(), filtering_sql.CF_PREDICT_USER, awkward_tables
    )


def test_error_monitor_recovers_from_crash(
    spark, awkward_tables, tmp_path, run_with_crash
):
    report_table = StoredTable(spark, str(tmp_path))
    score_fn = partial(filtering.predict, index=load_index(spark, awkward_tables))
    pairs_df = read_table(spark, awkward_tables, "score_pairs")
    run_with_crash(
        pairs_df,
        lambda stream: jobs.start_error_monitor(stream, score_fn, report_table),
    )
    metrics_df = report_table.read().drop("squared_error", "mse")
    assert_matches_sql(metrics_df, streams_sql.ERROR_REPORT, awkward_tables)


def test_ingest_recovers_from_partial_multi_table_write(
    spark, awkward_tables, tmp_path, run_with_crash
):
    landing_zone = LandingZone(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_tables, "json_lines")
    run_with_crash(
        lines_df, lambda stream: jobs.start_json_ingest(stream, landing_zone)
    )
    tables = [landing_zone.quarantine, *map(landing_zone.table, JSON_FEEDS)]
    ingested_seqs = [
        row.seq for table in tables for row in table.read().select("seq").collect()
    ]
    assert sorted(ingested_seqs) == sorted(row.seq for row in lines_df.collect())


@pytest.mark.parametrize("waves", [1, 4])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_monthly_reviews, streams_sql.MONTHLY_REVIEWS),
        (streams.stream_activity_features, streams_sql.VISIT_FEATURES),
    ],
    ids=["monthly", "visits"],
)
def test_results_are_independent_of_batch_count(spark, awkward_tables, job, sql, waves):
    assert_matches_sql(job(spark, awkward_tables, waves=waves), sql, awkward_tables)
