"""Tests for table and file storage, including partition rewrites and crash recovery."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from barwright import schemas, workspace
from barwright.errors import JobError, IncompleteWriteError
from barwright.plans.exports import export_trades
from barwright.queries import ledger, snapshots
from barwright.schemas import INT, RAW_BARS, build_schema
from barwright.session import TABLE_BUCKETS_KEY
from barwright.sources import files
from barwright.sources.bars import write_raw_bars, read_raw_bars
from barwright.sources.frames import read_input
from barwright.sources.tables import Table, bucketed_table
from tests.support import (
    ago,
    assert_same_rows,
    list_data_files,
    make_raw_bar,
    frame,
    hour,
    collect_records,
    save,
    settings,
    corrupt_files,
    stopped_at,
    read_table_rows,
    trade,
    values,
)

SCHEMA = build_schema(key=INT, value=INT, day=INT)
ROWS = [(10, 1, 1), (11, 2, 1), (20, 3, 2), (30, 4, 3)]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, f"{tmp_path}/table", SCHEMA, ("key",), ("day",))
    seeded_table.upsert(frame(spark, SCHEMA, ROWS))
    return seeded_table


def content(table):
    return values(table.read(), *SCHEMA.names)


def write_only_part(save_rows, table, rows, *options):
    save_rows(table, rows.where("key = 10"), *options)


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, f"{tmp_path}/none", SCHEMA, ("key",))
    assert not missing_table.exists()
    assert missing_table.read().schema == SCHEMA
    assert content(missing_table) == []


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_data_files(f"{table.path}/day=2") | list_data_files(
        f"{table.path}/day=3"
    )
    table.upsert(frame(spark, SCHEMA, [(11, None, 1), (40, 5, 4)]))
    assert content(table) == [
        (10, 1, 1),
        (11, None, 1),
        (20, 3, 2),
        (30, 4, 3),
        (40, 5, 4),
    ]
    assert unaffected_files < list_data_files(table.path)
    assert not list_data_files(f"{table.path}.staged")


def test_interrupted_upsert_is_applied_exactly_once(spark, table):
    with stopped_at(Table, "_save", damage=write_only_part):
        table.upsert(frame(spark, SCHEMA, [(12, 7, 1)]))
    with pytest.raises(IncompleteWriteError):
        table.read()
    with pytest.raises(IncompleteWriteError):
        read_input(spark, table.path, SCHEMA)

    table.upsert(frame(spark, SCHEMA, [(10, 8, 1)]))
    table.resume()
    assert content(table) == [
        (10, 8, 1),
        (11, 2, 1),
        (12, 7, 1),
        (20, 3, 2),
        (30, 4, 3),
    ]


def test_table_creation_is_atomic(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/new", SCHEMA, ("key",), ("day",))
    with stopped_at(Table, "_save", damage=write_only_part):
        table.overwrite(frame(spark, SCHEMA, ROWS))
    assert not table.exists()


def test_bucketed_upsert_preserves_bucket_count_and_unaffected_buckets(spark, tmp_path):
    def open_table():
        return bucketed_table(spark, f"{tmp_path}/table", SCHEMA, ("key",))

    with settings(spark, {TABLE_BUCKETS_KEY: 3}):
        open_table().upsert(frame(spark, SCHEMA, [(key, 0, 0) for key in range(30)]))
    files_before = list_data_files(open_table().path)
    open_table().upsert(frame(spark, SCHEMA, [(7, 1, 0)]))
    assert content(open_table()) == [(key, int(key == 7), 0) for key in range(30)]
    assert (
        len(files_before),
        len(files_before & list_data_files(open_table().path)),
    ) == (3, 2)


def test_overwrite_leaves_table_unchanged_when_evaluation_fails(spark, table):
    failing_df = (
        frame(spark, SCHEMA, ROWS).repartition(2).withColumn("value", expr("key div 0"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    table.resume()
    assert content(table) == ROWS


def test_overwrite_replaces_all_partitions(spark, table):
    table.write(frame(spark, SCHEMA, [(50, 9, 5)]), "overwrite")
    assert content(table) == [(50, 9, 5)]
    with pytest.raises(ValueError, match="mode"):
        table.write(table.read(), "replace")


def test_rejects_writes_with_mismatched_partitioning_or_schema(spark, table, tmp_path):
    unpartitioned_table = replace(
        table, path=save(spark, SCHEMA, ROWS, tmp_path / "flat")
    )
    with pytest.raises(JobError, match="not in folders by day"):
        unpartitioned_table.upsert(table.read())
    narrow_table = replace(table, schema=build_schema(key=INT, day=INT))
    with pytest.raises(JobError, match="would lose value"):
        narrow_table.remove(col("key") == 10)
    assert content(unpartitioned_table) == content(table) == ROWS


def test_insert_missing_is_idempotent(spark, table):
    for _ in range(2):
        table.insert_missing(frame(spark, SCHEMA, [(10, 99, 1), (31, 5, 3)]))
    assert content(table) == [*ROWS, (31, 5, 3)]


def test_ignores_uncommitted_files_from_interrupted_append(spark, table):
    rows = [(31, 5, 3)]
    save(
        spark,
        SCHEMA,
        rows,
        f"{table.path}/_temporary/0/task_202501010000_0001_m_000000/day=3",
    )
    table.insert_missing(frame(spark, SCHEMA, rows))
    assert content(table) == [*ROWS, *rows]


def test_compaction_rewrites_only_matching_partitions_and_recovers_from_crash(
    spark, table
):
    table.append(frame(spark, SCHEMA, [(9, 0, 1), (21, 0, 2)]))
    rows_before = content(table)
    with stopped_at(Table, "_save", damage=write_only_part):
        table.compact(col("key") == 10)
    table.compact(col("key") == 10)
    (compacted_file,) = list_data_files(f"{table.path}/day=1")
    assert pq.ParquetFile(compacted_file).read()["key"].to_pylist() == [9, 10, 11]
    assert len(list_data_files(f"{table.path}/day=2")) == 2
    assert content(table) == rows_before


def test_compacts_target_size_files_with_overlapping_key_ranges(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, ("key",), ("day",))
    for parity in (0, 1):
        table.append(
            frame(spark, SCHEMA, [(key, key, 1) for key in range(parity, 2000, 2)])
        )
    rows_before = content(table)
    target_file_bytes = (
        max(path.stat().st_size for path in list_data_files(table.path)) + 500
    )
    table.compact(lit(True), target_file_bytes)
    compacted_files = list_data_files(table.path)
    low_keys, high_keys = sorted(
        pq.ParquetFile(path).read()["key"].to_pylist() for path in compacted_files
    )
    assert low_keys + high_keys == list(range(2000))
    assert content(table) == rows_before
    table.compact(lit(True), target_file_bytes)
    assert list_data_files(table.path) == compacted_files


def test_emptying_partition_preserves_other_partitions_and_recovers_from_crash(table):
    unaffected_files = list_data_files(f"{table.path}/day=3")
    with stopped_at(Table, "_write_no_rows"):
        table.remove(col("key").isin(10, 20))
    table.resume()
    assert content(table) == [(11, 2, 1), (30, 4, 3)]
    assert unaffected_files < list_data_files(table.path)


@pytest.mark.parametrize("gone", [[], [10], [10, 20], [10, 11, 20, 30]])
def test_remove_physically_deletes_rows(table, tmp_path, gone):
    table.remove(col("key").isin(gone))
    keys_on_disk = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    assert sorted(sum(keys_on_disk, [])) == [
        key for key, _, _ in ROWS if key not in gone
    ]
    assert content(table) == [row for row in ROWS if row[0] not in gone]


def read_bar_keys(path):
    return set(values(pq.ParquetFile(path).read().to_pylist(), "ticker", "timestamp"))


def test_raw_bars_are_partitioned_by_ticker_and_preserve_ticker_values(spark, tmp_path):
    tickers = [None, "", " ", "007", "A", "A.B", "A/B=%", "X" * 300, "a", "true", "É"]
    raw_df = frame(
        spark,
        RAW_BARS,
        [make_raw_bar(t, ago(age)) for t in tickers for age in (1, 100)],
    )
    path = f"{tmp_path}/raw"
    write_raw_bars(raw_df, path)
    assert_same_rows(read_raw_bars(spark, path), raw_df)
    corrupt_files(
        [
            file
            for file in list_data_files(path)
            if read_bar_keys(file) != {("A", ago(1))}
        ]
    )
    filtered_df = read_raw_bars(spark, path, "a,nofiles", since=ago(48))
    assert values(filtered_df, "ticker", "timestamp") == [("A", ago(1))]
    with pytest.raises(JobError, match="in folders by date, symbol"):
        write_raw_bars(raw_df, path, groups=2)


def test_initial_raw_write_creates_one_file_per_partition(spark, tmp_path, any_session):
    timestamps = [None, *map(ago, range(1, 49))]
    raw_df = frame(
        spark,
        RAW_BARS,
        [make_raw_bar(ticker, ts) for ticker in "AB" for ts in timestamps],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        write_raw_bars(raw_df, f"file://{tmp_path}/raw bars")
    assert len(list(tmp_path.glob("raw bars/date=*/symbol=*/*"))) == 6
    assert_same_rows(read_raw_bars(spark, f"{tmp_path}/raw bars"), raw_df)
    write_raw_bars(raw_df, f"{tmp_path}/raw bars")
    assert_same_rows(read_raw_bars(spark, f"{tmp_path}/raw bars"), raw_df.union(raw_df))


def test_read_raw_bars_prunes_partitions(spark, tmp_path):
    rows = [make_raw_bar(ticker, ago(age)) for ticker in "ABCDEFGH" for age in (1, 100)]
    for num_groups in (4, 3):
        write_raw_bars(frame(spark, RAW_BARS, rows), str(tmp_path), num_groups)
    corrupt_files(
        [
            path
            for path in list_data_files(tmp_path)
            if ("A", ago(1)) not in read_bar_keys(path)
        ]
    )
    filtered_df = read_raw_bars(spark, str(tmp_path), "a", since=ago(48))
    assert values(filtered_df, "ticker", "timestamp") == [("A", ago(1))] * 2
    assert read_raw_bars(spark, str(tmp_path), since=ago(-48)).count() == 0


def test_read_raw_bars_supports_ticker_first_partition_layout(spark, tmp_path):
    wide_schema = build_schema(RAW_BARS, extra=INT)
    save(
        spark,
        wide_schema,
        [make_raw_bar("007", ago(1))],
        tmp_path / "ticker=007/year=2025/month=04/day=01",
    )
    save(
        spark,
        wide_schema,
        [make_raw_bar("B", ago(99))],
        tmp_path / "ticker=B/year=2025/month=03/day=28",
    )
    filtered_df = read_raw_bars(spark, str(tmp_path), ["007", "NOFILES"], since=ago(48))
    assert filtered_df.schema == RAW_BARS
    assert values(filtered_df, "ticker") == [("007",)]
    assert values(read_raw_bars(spark, str(tmp_path)), "ticker") == [("007",), ("B",)]
    assert read_raw_bars(spark, str(tmp_path), "NOFILES").count() == 0


def test_exported_signals_match_snapshot(spark, odd_dir, strained):
    exported_df = snapshots.export_signals_json(spark, odd_dir)
    assert_same_rows(
        exported_df.drop("json"), snapshots.publish_signal_snapshot(spark, odd_dir)
    )
    for row in collect_records(exported_df):
        document = json.loads(row.pop("json"))
        assert (
            document | {"timestamp": datetime.fromisoformat(document["timestamp"])}
            == row
        )


def test_exported_portfolios_preserve_decimal_precision(spark, odd_dir, strained):
    portfolios_by_id = {
        row["session_id"]: row for row in read_table_rows(odd_dir, "portfolios")
    }
    exported_rows = collect_records(ledger.export_portfolios_json(spark, odd_dir))
    assert len(exported_rows) == len(portfolios_by_id)
    for row in exported_rows:
        document, expected = (
            json.loads(row["json"], parse_float=Decimal),
            portfolios_by_id[row["session_id"]],
        )
        positions = [
            {"ticker": ticker, **fields}
            for ticker, fields in document["positions"].items()
        ]
        timestamps = {
            key: datetime.fromisoformat(document[key])
            for key in ("created_at", "updated_at")
        }
        assert list(document) == schemas.PORTFOLIOS.names
        assert document | timestamps | {"positions": positions} == expected
        assert (row["cash"], row["open_positions"]) == (
            float(expected["cash"]),
            len(positions),
        )
        cost_basis = sum(
            position["qty"] * position["avg_cost"] for position in positions
        )
        assert row["cost_basis"] == pytest.approx(float(cost_basis))


def test_exported_trades_match_trade_log(spark, odd_dir, strained):
    exported_df = ledger.export_trades_json(spark, odd_dir).drop("json")
    assert_same_rows(exported_df, read_table_rows(odd_dir, "trade_log"))


@pytest.mark.parametrize(("limit", "exported"), [(None, 500), (300, 300)])
def test_export_trades_respects_optional_limit(spark, tmp_path, limit, exported):
    rows = [trade(f"t{i}", "a", "X", "BUY", 1, 1, hour(i)) for i in range(500)]
    log_path = save(spark, schemas.TRADE_LOG, rows, tmp_path / "log")
    export_trades(spark, log_path, f"{tmp_path}/json", limit=limit)
    assert spark.read.text(f"{tmp_path}/json").count() == exported


def test_scratch_paths_are_unique_and_under_checkpoint_root(spark):
    root = workspace.get_checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir", root)
    first_path, second_path = (
        workspace.new_scratch_path(spark, "test") for _ in range(2)
    )
    assert first_path != second_path
    assert root in first_path
