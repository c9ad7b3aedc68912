"""Tables stay consistent across interruptions and reruns, and file extensions select the reader."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, spark_partition_id, xxhash64

from tallywatch.__main__ import main
from tallywatch.errors import InvalidInputError, NotFoundError, RunInProgressError
from tallywatch.operators.staging import stage, staging_scope
from tallywatch.sources import ledger
from tallywatch.sources.lease import exclusive_run
from tallywatch.sources.ledger import (
    CounterTable,
    IndexedTable,
    AppendLogTable,
    UpsertTable,
)
from tallywatch.sources.locations import Location, get_shared_folder
from tallywatch.sources.readers import read_table
from tallywatch.sources.tables import CommitStore, Table
from tests.made_up import make_df


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_table_can_be_overwritten_from_its_own_data(spark, folder):
    table = Table(folder / "numbers")
    with pytest.raises(NotFoundError):
        table.read()
    original_df = table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert collect_sorted(table.read()) == [(10,), (11,)]
    assert collect_sorted(original_df) == [(0,), (1,)]


def test_uncommitted_write_is_not_visible(spark, folder):
    table = Table(folder / "numbers")
    table.replace(spark.range(1))

    def write_then_interrupt(location: Location):
        spark.range(99).write.parquet(location.uri)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.commit(write_then_interrupt)
    assert table.read().count() == 1
    assert table.replace(spark.range(2)).count() == table.read().count() == 2


def test_superseded_excludes_recent_and_in_progress_commits(folder):
    store = CommitStore(folder / "versions")
    assert store.superseded() == []
    commit_dirs = [store.commit(lambda _: {}).folder.name for _ in range(4)]
    (store.folder / "00000000-00000004-0/under_way").write_text("")
    assert sorted(location.name for location in store.superseded()) == commit_dirs[:2]


def test_partitioned_and_empty_commits_preserve_schema(spark, folder):
    table = Table(folder / "parts", partition_by=["part"])
    df = make_df(spark, part=["01", "2"], value=[1, 2])
    assert table.append(df.limit(0)).dtypes == df.dtypes
    table.append(df)
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_read_by_file_preserves_session_config(spark, folder):
    table = Table(folder / "rows")
    original_conf = spark.conf.getAll
    table.replace(
        spark.range(500, numPartitions=1), parquet_options={"maxRecordsPerFile": 5}
    )
    df = table.read_by_file(table.live())
    assert df.select(spark_partition_id()).distinct().count() == 100
    assert collect_sorted(df) == collect_sorted(spark.range(500))
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_counter_updates_are_idempotent_across_replays_and_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(ledger, "COMPACT_AFTER", 2)
    counts = CounterTable(Table(folder / "counts"), ["key"])
    for batch_id in range(5):
        batch_df = make_df(
            spark, key=[-(2**63), -(2**63), 2**63 - 1 - batch_id], n=[1, 1, 5]
        )
        for _ in range(2):
            before, after = counts.update(batch_df, batch_id, ["key"])
            assert collect_sorted(before) == [(-(2**63), 2 * batch_id)][:batch_id]
            assert collect_sorted(after) == [
                (-(2**63), 2 * batch_id + 2),
                (2**63 - 1 - batch_id, 5),
            ]
    assert [row[1] for row in collect_sorted(counts.read())] == [10, 5, 5, 5, 5, 5]
    assert [(commit.first, commit.number) for commit in counts.table.live()] == [
        (0, 3),
        (4, 4),
    ]
    with pytest.raises(InvalidInputError, match="checkpoint"):
        counts.add(batch_df, 0)


def test_compacting_small_increments_does_not_rewrite_large_commit(spark, folder):
    counts = CounterTable(Table(folder / "counts"), ["key"])
    for n_rows in (20_000, 1, 1):
        counts.add(
            spark.range(n_rows).select(xxhash64("id").alias("key"), lit(1).alias("n"))
        )
    counts.compact()
    assert [(commit.first, commit.number) for commit in counts.table.live()] == [
        (0, 0),
        (1, 2),
    ]
    assert counts.read().agg(count("*"), F.max("n")).first() == (20_000, 3)


@pytest.mark.parametrize("hot_key", [0, None])
def test_append_log_merges_each_hot_key_row_once(either, folder, hot_key):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    append_log = AppendLogTable(
        Table(Location(either, folder.uri) / "journal"), ["key"], sum_by_key
    )
    for _ in range(2):
        append_log.add(make_df(either, key=[hot_key] * 100 + [1, 2, 2], n=[1] * 103))
    merged = append_log.read().sort("key").collect()
    assert list(map(tuple, merged)) == [(hot_key, 200), (1, 2), (2, 4)]


def test_upsert_replaces_all_rows_for_key(spark, folder):
    table = UpsertTable(Table(folder / "latest"), ["key"])
    table.add(make_df(spark, key=[1, 1, 2], value=["a", "b", "c"]))
    table.add(make_df(spark, key=[1, 3], value=["d", "e"]))
    table.compact()
    table.add(make_df(spark, key=[3, 3], value=["f", "g"]))
    assert collect_sorted(table.read()) == [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    assert collect_sorted(read_table(folder / "latest")) == collect_sorted(table.read())


def test_staged_files_remain_in_shared_dir_until_scope_exits(spark):
    with staging_scope():
        scoped_file = stage(spark.range(3)).inputFiles()[0]
    unscoped_file = stage(spark.range(3)).inputFiles()[0]
    assert (
        get_shared_folder(spark).uri in unscoped_file
        and Location(spark, unscoped_file).exists()
    )
    assert not Location(spark, scoped_file).exists()


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def mock_session(master: str, conf: dict[str, str]) -> Mock:
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(conf=conf, sparkContext=context)

    cluster_session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_shared_folder(cluster_session).uri == "hdfs:///shared/tallywatch"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session("yarn", {}))
    assert get_shared_folder(mock_session("local[2]", {})).uri.startswith(
        tempfile.gettempdir()
    )


def test_lease_blocks_concurrent_runs_until_released(folder):
    with exclusive_run(folder, lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(RunInProgressError), exclusive_run(
            folder, lease_seconds=1.5
        ):
            pass
    with exclusive_run(folder):
        pass


def test_stale_lease_expires(folder, tmp_path):
    (folder / "leases/killed").write_text("")
    os.utime(tmp_path / "leases/killed", (0, time.time() - 3600))
    with exclusive_run(folder):
        assert (folder / "leases/killed").exists()


def test_read_table_selects_format_by_extension(spark, folder, tmp_path):
    (tmp_path / "rows.csv").write_text(
        'id,job,age,at\n1,"a,""b""",,2025-09-07 00:30:00\n'
    )
    df = read_table(
        folder / "rows.csv", {"id": "bigint", "age": "int", "at": "timestamp_ntz"}
    )
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "int",
        "timestamp_ntz",
    ]
    assert collect_sorted(df) == [(1, 'a,"b"', None, datetime(2025, 9, 7, 0, 30))]

    Table(folder / "stored").replace(df)
    assert collect_sorted(read_table(folder / "stored")) == collect_sorted(df)

    (tmp_path / "rows.json").write_text("{}")
    with pytest.raises(InvalidInputError, match="only .parquet and .csv"):
        read_table(folder / "rows.json")
    with pytest.raises(NotFoundError):
        read_table(folder / "absent.parquet")


def test_only_undeclared_csv_columns_are_inferred(folder, tmp_path):
    (tmp_path / "rows.csv").write_text("id,n,x,t,blank\n1,5,1,a,\n2,,2.5,7,\n")
    dtypes = [
        dtype for _, dtype in read_table(folder / "rows.csv", {"id": "string"}).dtypes
    ]
    assert dtypes == ["string", "bigint", "double", "string", "string"]
    # The last line is deliberately malformed. All columns are declared, so it is not parsed yet.
    (tmp_path / "declared.csv").write_text("id\n1\n2,3,4\n")
    assert read_table(folder / "declared.csv", {"id": "int"}).dtypes == [("id", "int")]


@pytest.mark.parametrize("n_fresh", [0, 5000])
def test_sparse_key_lookup_avoids_full_scan(spark, folder, n_fresh):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    index = IndexedTable(
        Table(Location(session, folder.uri) / "index"), ["id"], lambda df: df
    )
    index.add(session.range(2_000_000))
    keys_df = session.range(17, 2_000_000, 20_011)
    matched_df = index.matching(
        keys_df.union(session.range(10**7, 10**7 + n_fresh)), before=1
    )
    assert collect_sorted(matched_df) == collect_sorted(keys_df)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 100 <= scan.metrics().apply("numOutputRows").value() <= 2_000_000 / 10

    many_keys_df = session.range(-5000, 2_000_000, 999)
    assert collect_sorted(index.matching(many_keys_df, before=1)) == collect_sorted(
        many_keys_df.filter("id >= 0")
    )


def test_lookup_matches_duplicate_and_boundary_keys(either, folder):
    boundary_keys_df = either.range(1).select(explode(lit([-(2**63), 2**63 - 1])))
    index = IndexedTable(
        Table(Location(either, folder.uri) / "index"), ["id"], lambda df: df
    )
    index.add(either.range(3000).union(boundary_keys_df))
    keys_df = either.range(0, 3000, 7).union(boundary_keys_df)
    assert collect_sorted(
        index.matching(keys_df.union(keys_df), before=1)
    ) == collect_sorted(keys_df)


def test_directory_listing_preserves_special_characters(folder, tmp_path):
    assert folder.children() == (folder / "absent").children() == []
    names = ["a, b", "50% é", "line\nbreak"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(child.name for child in folder.children()) == sorted(names)


def test_run_removes_only_its_own_superseded_commits(folder):
    prior_dir = CommitStore(folder / "versions").commit(lambda _: {}).folder.name
    store = CommitStore(folder / "versions", remove_own=True)
    own_dirs = [store.commit(lambda _: {}).folder.name for _ in range(5)]
    assert sorted(child.name for child in store.folder.children()) == [
        prior_dir,
        *own_dirs[-2:],
    ]


def test_cli_lists_superseded_commits_excluding_models(folder, capsys):
    commit_uris = {
        name: [
            CommitStore(folder / name).commit(lambda _: {}).folder.uri for _ in range(3)
        ]
        for name in ("reports/drift", "model")
    }
    main(["--superseded", folder.uri])
    assert capsys.readouterr().out.split()[1:] == commit_uris["reports/drift"][:1]
