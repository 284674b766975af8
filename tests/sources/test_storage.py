"""Tests for workspaces, keyed tables and file formats."""

import gzip
import math
import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from signalmill.sources import files, storage
from signalmill.sources.change_log import ChangeLog
from signalmill.sources.keyed_table import KeyedTable, hash_buckets, count_runs_to_keep
from signalmill.sources.workspace import Workspace
from tests.support import assert_same_rows, read_csv_export, collect_rows


def never_called(*_):
    raise AssertionError("finished work was done again")


def test_materialize_writes_to_shared_root(spark, table):
    materialized_df = storage.materialize(table("x int", [(1,)]))
    assert all(
        storage.get_shared_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_output_writes_are_atomic_and_idempotent(spark, table, tmp_path):
    workspace = Workspace(spark, tmp_path)
    df = table("x int", [(1,)])

    def write_then_fail(path: str) -> None:
        df.write.parquet(path)
        raise OSError("lost the cluster")

    with pytest.raises(OSError, match="lost"):
        workspace.output("numbers", write_then_fail)
    assert not workspace.has("numbers")
    assert (
        collect_rows(workspace.table("numbers", df))
        == collect_rows(workspace.table("numbers", never_called))
        == [(1,)]
    )


@pytest.mark.parametrize(
    ("kind", "days"),
    [("int", [1, 2, 3]), ("date", [date(2024, 1, n) for n in (1, 2, 3)])],
)
def test_only_missing_partitions_are_built(spark, table, tmp_path, kind, days):
    workspace = Workspace(spark, tmp_path)
    build_calls = []

    def build(missing: list):
        build_calls.append(missing)
        return table(f"run int, day {kind}", [(len(build_calls), day) for day in days])

    workspace.partitions("daily", ["day"], days[:2], build)
    assert_same_rows(
        workspace.partitions("daily", ["day"], days[1:], build),
        [(1, days[1]), (2, days[2])],
    )
    assert collect_rows(
        workspace.partitions("daily", ["day"], days[:1], never_called)
    ) == [(1, days[0])]
    assert build_calls == [days[:2], days[2:]]


def test_keyed_table_applies_each_batch_once(spark, table, tmp_path):
    totals = KeyedTable(
        Workspace(spark, tmp_path),
        "totals",
        "key string, n bigint",
        ["key"],
        compact_every=2,
    )
    for batch_id, keys in [("a-1", "xxy"), ("b", "x"), ("a-1", "xxy"), ("c", "yz")]:
        totals.merge(
            batch_id,
            table("key string, n bigint", [(key, 1) for key in keys]),
            {"n": F.sum("n")},
        )
    assert_same_rows(totals.read(), [("x", 3), ("y", 2), ("z", 1)])
    totals.apply(
        "d", table("key string, n bigint, _deleted boolean", [("x", None, True)])
    )
    assert collect_rows(
        totals.insert_new(
            "e", table("key string, n bigint", [("x", 7), ("x", 7), ("y", 7)])
        )
    ) == [("x", 7)]
    assert_same_rows(totals.read(), [("x", 7), ("y", 2), ("z", 1)])


def test_batch_reads_and_compacts_only_affected_partitions(spark, table, tmp_path):
    workspace = Workspace(spark, tmp_path)
    totals = KeyedTable(
        workspace, "totals", "day int, n bigint", ["day"], col("day"), compact_every=2
    )
    for batch_id, days in enumerate([[1, 2, 3], [2], [3], [3, 4], [4]]):
        totals.merge(
            batch_id,
            table("day int, n bigint", [(day, 1) for day in days]),
            {"n": F.sum("n")},
        )
    assert_same_rows(totals.read(), [(1, 1), (2, 2), (3, 3), (4, 2)])
    compacted_partitions = {
        (int(path.parent.name), path.name)
        for path in tmp_path.glob("totals/merged/*/part=*")
    }
    assert compacted_partitions == {(2, "part=2"), (4, "part=3")}
    scanned_partitions = {
        tuple(file.split("/")[-3:-1])
        for file in totals.read(table("day int", [(3,), (4,)])).inputFiles()
    }
    assert scanned_partitions == {
        (f"{4:012}", "part=3"),
        (f"{4:012}-3", "part=4"),
        (f"{5:012}-4", "part=4"),
    }


def test_small_batches_of_random_keys_do_not_rewrite_large_table(
    spark, table, tmp_path
):
    schema = "key bigint, n bigint"
    rng = random.Random(0)
    keyed_table = KeyedTable(
        Workspace(spark, tmp_path),
        "t",
        schema,
        ["key"],
        hash_buckets(["key"], 2),
        compact_every=2,
    )
    keyed_table.apply("load", spark.range(100_000).selectExpr("id as key", "-id as n"))
    expected = {key: -key for key in range(100_000)}
    for batch_id in range(4):
        changes = [
            (key, batch_id, rng.choice([True, False, None]))
            for key in rng.sample(range(0, 102_000, 50), 1000)
        ]
        keyed_table.apply(batch_id, table(f"{schema}, _deleted boolean", changes))
        expected |= {key: None if deleted else n for key, n, deleted in changes}
    assert sorted(collect_rows(keyed_table.read())) == sorted(
        item for item in expected.items() if item[1] is not None
    )
    assert (
        0
        < spark.read.parquet(
            str(tmp_path / "t/merged"), recursiveFileLookup=True
        ).count()
        <= 4000
    )


def test_full_compaction_drops_tombstones(spark, table, tmp_path):
    keyed_table = KeyedTable(
        Workspace(spark, tmp_path), "t", "day int", ["day"], col("day"), compact_every=1
    )
    keyed_table.apply("add", table("day int", [(1,), (2,)]))
    keyed_table.apply("remove", table("day int, _deleted boolean", [(1, True)]))
    assert (
        collect_rows(keyed_table.read()) == [(2,)]
        and not keyed_table.read(table("day int", [(1,)])).inputFiles()
    )


def test_write_amplification_and_run_count_grow_logarithmically():
    run_sizes = []
    rows_written = 0
    num_batches = 10_000
    for _ in range(num_batches):
        num_retained = count_runs_to_keep([*run_sizes, 1])
        run_sizes[num_retained:] = [sum(run_sizes[num_retained:]) + 1]
        rows_written += run_sizes[-1]
        assert len(run_sizes) <= math.log2(num_batches)
    assert rows_written < num_batches * math.log2(num_batches)


def test_change_log_compacts_equal_length_runs_and_reads_longest(
    spark, table, tmp_path
):
    log = ChangeLog(
        Workspace(spark, tmp_path),
        "log",
        table("n int, key int", []).schema,
        ["key"],
        fan_in=2,
    )
    assert log.read().isEmpty()
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
        log.append(
            batch_id,
            table("n int, key int", [(batch_id, batch_id % 5), (batch_id, None)]),
        )
    assert_same_rows(log.read(), [(5, 0), (6, 1), (2, 2), (3, 3), (4, 4), (6, None)])
    scanned_ranges = {
        tuple(map(int, file.split("/")[-2].split("-")))
        for file in log.read().inputFiles()
    }
    assert scanned_ranges == {(0, 3), (4, 5), (6, 6)}
    log.append(8, table("n int, key int", []))
    with pytest.raises(FileNotFoundError, match="batch 7"):
        log.read()


def test_workspace_rejects_changed_settings(spark, tmp_path):
    for days in [(1, 2), [1, 2]]:
        Workspace.open(spark, "job", str(tmp_path), days=days, until=date(2024, 1, 1))
    with pytest.raises(ValueError, match="use a new folder"):
        Workspace.open(spark, "job", str(tmp_path), days=[1, 2], until=date(2024, 1, 2))


def test_scratch_tables_are_deleted_on_context_exit(spark, table):
    with pytest.raises(OSError, match="lost"), storage.scratch_tables(
        spark
    ) as materialize:
        (file,) = materialize(table("x int", [(1,)]).coalesce(1)).inputFiles()
        assert storage.exists(spark, file)
        raise OSError("lost the cluster")
    assert (
        not storage.exists(spark, file)
        and spark.conf.get(storage.SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_sorted_export_is_ordered_across_files(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 4).select(
        (col("id") * 7919 % 300_000).alias("id"), rand(0).alias("score")
    )
    files.write_csv(df, str(tmp_path / "export"), ["id"], "gzip")
    assert len(list((tmp_path / "export").glob("part-*.gz"))) > 1
    assert read_csv_export(tmp_path / "export").id.tolist() == list(range(300_000))


def test_read_csv_supports_custom_delimiter_and_encoding(spark, tmp_path):
    (tmp_path / "cities.dat").write_bytes("1::北京::2023/01/31\n".encode("gbk"))
    options = {
        "header": False,
        "sep": "::",
        "encoding": "GBK",
        "dateFormat": "yyyy/MM/dd",
    }
    assert collect_rows(
        files.read_csv(spark, str(tmp_path), "id int, city string, day date", **options)
    ) == [(1, "北京", date(2023, 1, 31))]


def test_read_json_adds_source_path_column(spark, tmp_path):
    (tmp_path / "toys.json.gz").write_bytes(
        gzip.compress(b"{'id': 1, 'tags': ['a']}\n")
    )
    row = files.read_json(
        spark, f"{tmp_path}/*.gz", "id int, tags array<string>", path_column="path"
    ).first()
    assert row[:2] == (1, ["a"]) and row.path.endswith("toys.json.gz")


def test_record_blocks_round_trip(spark, table, tmp_path):
    schema = "id int, text string"
    rows = [(1, " a: b\t é "), (2, ""), (3, None)]
    files.write_records(
        table(schema, [*rows, (4, "x\n\nid: 9\r")]), str(tmp_path / "dump")
    )
    assert_same_rows(
        files.read_records(spark, str(tmp_path / "dump"), schema),
        [*rows, (4, "x  id: 9 ")],
    )
