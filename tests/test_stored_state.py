"""Tests for read and write amplification on large tables and for crash-safe output replacement."""

from contextlib import suppress
from itertools import count

import pyarrow.parquet as pq
import pytest

from starcast import storage
from starcast.operators import filtering
from starcast.operators.rating_index import RatingIndex
from starcast.plans.filtering import load_index, load_unlabelled_pairs
from starcast.session import create_small_df
from starcast.sources import key_partitions, stored_table
from starcast.sources.key_partitions import (
    PARTITION,
    KeyPartitionedTable,
    compute_num_partitions,
    with_partition_id,
)
from starcast.sources.stored_table import StoredTable
from starcast.sources.text_output import (
    PREDICTIONS_HEADER,
    read_predictions,
    write_predictions,
    write_predictions_file,
)
from tests.support import assert_same_rows, get_executed_plan, count_scanned_rows

N_ROWS = 40_000


def make_key_value_df(spark, start: int, stop: int, value: int):
    return spark.range(start, stop, 1, 2).selectExpr("id AS key", f"{value} AS value")


def count_rows_on_disk(directory) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def predictions(spark, value: float):
    return spark.sql(f"SELECT 1 seq, 'u' user_id, 'b' business_id, {value}D prediction")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = StoredTable(spark, str(tmp_path), ["key"])
    seeded_table.replace(make_key_value_df(spark, 0, N_ROWS, 0), "start")
    return seeded_table


def test_single_row_upserts_avoid_rewrites_and_retain_all_versions(
    spark, table, tmp_path
):
    for n in range(1, 18):
        table.add(make_key_value_df(spark, n, n + 1, 1), f"change-{n}")
    assert count_rows_on_disk(tmp_path) == N_ROWS + 17 + 16
    for n in (1, 15, 16, 17):
        assert table.read(f"change-{n}").selectExpr(
            "count(*)", "sum(value)"
        ).first() == (N_ROWS, n)
    assert (
        table.read_labelled("start").columns == table.read().columns == ["key", "value"]
    )
    assert table.read_labelled("change-16").collect() == [(16, 1)]


def test_compaction_rewrites_only_heavily_updated_partition(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING", 2)
    n_partitions = compute_num_partitions(N_ROWS)
    initial_files = set(table.read().inputFiles())
    partitioned_df = with_partition_id(
        make_key_value_df(spark, N_ROWS - 3000, N_ROWS + 3000, 1), ["key"], n_partitions
    )
    upserts = [
        partitioned_df.filter(f"{PARTITION} = 3").drop(PARTITION),
        make_key_value_df(spark, 0, 40, 2),
    ]
    upserts.append(make_key_value_df(spark, 30, 50, 3))
    expected = dict.fromkeys(range(N_ROWS), 0)
    for upsert_df in upserts:
        table.add(upsert_df)
        expected |= dict(upsert_df.collect())
    assert sorted(table.read().collect()) == sorted(expected.items())
    assert (
        len(initial_files) == n_partitions > 10
        and len(initial_files - set(table.read().inputFiles())) == 1
    )
    assert count_rows_on_disk(tmp_path) < 1.1 * N_ROWS
    assert table.read("start").filter("value > 0").isEmpty()
    pruned_df = table.read_around(make_key_value_df(spark, 9999, 10_000, 0))
    assert (
        pruned_df.count() < N_ROWS / 10
        and pruned_df.filter("key IN (35, 9999)").count() == 2
    )


def test_partition_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING", 2)
    growing_table = StoredTable(spark, str(tmp_path), ["key"])
    for n_rows in (0, 10, N_ROWS):
        growing_table.add(make_key_value_df(spark, 0, n_rows, n_rows))
    assert len(growing_table.read().inputFiles()) == compute_num_partitions(N_ROWS)
    assert growing_table.read().groupBy("value").count().collect() == [(N_ROWS, N_ROWS)]


def test_key_lookup_matches_semi_join_for_few_many_or_no_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_partitions, "MAX_LISTED_KEYS", 20)
    df = spark.range(N_ROWS).selectExpr(
        "string(if(id % 3 = 0, 0, id div 4)) AS key", "id"
    )
    path = f"{tmp_path}/rows"
    partitioned_table = KeyPartitionedTable.open(
        spark, path, **KeyPartitionedTable.write(df, path, "key")
    )
    for keys in (
        [],
        ["absent", None],
        ["0", "7", "7"],
        map(str, range(15)),
        map(str, range(50)),
    ):
        keys_df = create_small_df(spark, zip(keys), "key string")
        assert sorted(partitioned_table.rows_of(keys_df).collect()) == sorted(
            df.join(keys_df, "key", "semi").collect()
        )


def test_small_batch_scans_fraction_of_saved_index(
    spark, large_tables, tmp_path, monkeypatch
):
    index = load_index(spark, large_tables)
    pairs_df = load_unlabelled_pairs(spark, large_tables)
    index.save(f"{tmp_path}/index")
    batch_df = storage.materialize(pairs_df.orderBy("seq").limit(5))
    scans = {}

    def rows_of_spy(partitioned_table, keys_df, rows_of=KeyPartitionedTable.rows_of):
        scans[partitioned_table.key] = rows_of(partitioned_table, keys_df)
        return scans[partitioned_table.key]

    monkeypatch.setattr(KeyPartitionedTable, "rows_of", rows_of_spy)
    predictions_df = filtering.predict(
        batch_df, RatingIndex.load(spark, f"{tmp_path}/index")
    )
    assert_same_rows(
        predictions_df.collect(), filtering.predict(batch_df, index).collect()
    )
    assert not any(str(tmp_path) in file for file in predictions_df.inputFiles())
    assert f"PartitionFilters: [{PARTITION}" in get_executed_plan(scans["pivot"])
    rows_scanned = {key: count_scanned_rows(scan_df) for key, scan_df in scans.items()}
    assert (
        len(rows_scanned) == 4
        and 0 < sum(rows_scanned.values()) < index.cells.count() / 3
    )
    for key, scan_df in scans.items():
        # The only extra rows scanned for a key are those in its first and last row groups.
        assert (
            rows_scanned[key]
            <= scan_df.count() + 2 * 64 * scan_df.select(key).distinct().count()
        )


@pytest.mark.parametrize("n_renames", range(4))
def test_crash_during_swap_leaves_complete_output(
    spark, tmp_path, monkeypatch, n_renames
):
    def move_or_crash(*args, move=storage.move, call_counter=count()):
        if next(call_counter) >= n_renames:
            raise SystemExit
        move(*args)

    path = f"{tmp_path}/out"
    for value in (1.0, 2.0):
        write_predictions(predictions(spark, value), path)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(storage, "move", move_or_crash)
        write_predictions(predictions(spark, 3.0), path)
    swap_completed = n_renames >= 2
    assert (tmp_path / "out").exists() == (n_renames != 1)
    assert read_predictions(spark, path).collect() == [("u", "b", 2.0 + swap_completed)]
    write_predictions(predictions(spark, 4.0), path)
    assert read_predictions(spark, path).collect() == [("u", "b", 4.0)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    assert len(list(tmp_path.glob("out/_earlier/*/_SUCCESS"))) == 2 + swap_completed


def test_single_file_write_replaces_previous_output_atomically(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise SystemExit

    output_path = tmp_path / "out"
    write_predictions(predictions(spark, 1.0), str(output_path))
    for value in (2.0, 3.0):
        with monkeypatch.context() as patch, suppress(SystemExit):
            patch.setattr(storage.os, "replace", crash)
            write_predictions_file(predictions(spark, 9.0), str(output_path))
        assert read_predictions(spark, str(output_path)).first().prediction == value - 1
        write_predictions_file(predictions(spark, value), str(output_path))
        assert output_path.read_text() == f"{PREDICTIONS_HEADER}\nu,b,{value}\n"
    assert [backup.is_file() for backup in sorted(tmp_path.glob("_earlier-out/*"))] == [
        False,
        True,
        True,
    ]
    with pytest.raises(FileExistsError):
        write_predictions_file(predictions(spark, 4.0), str(tmp_path))


def test_non_local_write_overwrites_file_with_hadoop_rename(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_is_disk", lambda _: False)
    for value in (1.0, 2.0):
        write_predictions_file(predictions(spark, value), f"{tmp_path}/out.csv")
    assert read_predictions(spark, f"{tmp_path}/out.csv").collect() == [("u", "b", 2.0)]
    assert (
        next(tmp_path.glob("_earlier-out.csv/[0-9]*")).read_text().endswith("u,b,1.0\n")
    )
