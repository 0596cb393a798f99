from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from railtide.models.registry import register_models
from railtide.session import run_concurrently
from railtide.sources.warehouse import Warehouse
from railtide.storage.files import Folder
from railtide.storage.layers import AppendLog
from railtide.storage.scratch import materialize, get_checkpoint_dir, staged
from railtide.storage.tables import VersionedTable
from railtide.storage.versions import WriteConflict
from tests.support import collect_sorted_rows


def make_partitioned_df(spark, *ids):
    """Create a DataFrame with the given ids and a partition column ``part`` equal to ``id // 10``."""
    return (
        spark.range(100)
        .where(f"id IN ({', '.join(map(str, (-1, *ids)))})")
        .selectExpr("id", "int(id / 10) AS part")
    )


def test_replace_partitions_overlays_base_without_modifying_it(spark, output_dir):
    table = VersionedTable(
        spark, output_dir, ["part"], base=make_partitioned_df(spark, 1, 11, 21)
    )
    table.replace_partitions(
        make_partitioned_df(spark, 12, 32), ["part=1", "part=2", "part=3"]
    )
    previous_version_df = table.read()
    table.replace_partitions(make_partitioned_df(spark), ["part=3"])

    assert collect_sorted_rows(previous_version_df, "id") == [1, 12, 32]
    assert collect_sorted_rows(table.read(), "id") == [1, 12]
    assert collect_sorted_rows(table.read(["part=0", "part=2"]), "id") == [1]


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = VersionedTable(spark, output_dir)
    table.replace(make_partitioned_df(spark, 1))
    with pytest.raises(PySparkException):
        table.replace(
            make_partitioned_df(spark, 2, 99).where("assert_true(id < 99) IS NULL")
        )
    assert collect_sorted_rows(table.read(), "id") == [1]
    table.replace(make_partitioned_df(spark, 3))
    assert collect_sorted_rows(table.read(), "id") == [3]


def test_writer_removes_only_its_own_superseded_versions(spark, output_dir):
    VersionedTable(spark, output_dir, ["part"]).replace_partitions(
        make_partitioned_df(spark, 10), ["part=1"]
    )
    table = VersionedTable(spark, output_dir, ["part"], keep=1)
    table.replace_partitions(make_partitioned_df(spark, 1), ["part=0"])
    for row_id in (11, 12, 13):
        table.replace_partitions(make_partitioned_df(spark, row_id), ["part=1"])

    retained_versions = sorted(
        int(path.name.split("=")[1].split("-")[0])
        for path in Path(output_dir).glob("version=*")
    )
    assert retained_versions == [1, 2, 4, 5]
    assert table.expired() == list(
        map(str, Path(output_dir).glob("version=000000001-*"))
    )
    assert collect_sorted_rows(table.read(), "id") == [1, 13]


def test_stale_writer_raises_write_conflict(spark, output_dir):
    first_writer, second_writer = (
        VersionedTable(spark, output_dir, ["part"]).pinned() for _ in range(2)
    )
    first_writer.replace_partitions(make_partitioned_df(spark, 1), ["part=0"])
    with pytest.raises(WriteConflict):
        second_writer.replace_partitions(make_partitioned_df(spark, 11), ["part=1"])
    assert collect_sorted_rows(VersionedTable(spark, output_dir).read(), "id") == [1]
    assert len(list(Path(output_dir).glob("version=*"))) == 1


def test_concurrent_writes_lose_no_updates_and_latest_version_lookup_uses_few_probes(
    spark, output_dir, monkeypatch
):
    def write_updates(writer_id):
        table = VersionedTable(spark, output_dir)
        for iteration in range(10):
            table.transact(
                lambda view: view.amend(
                    notes={"count": view.notes().get("count", 0) + 1}
                )
            )
            table.amend(notes={f"{writer_id}-{iteration}": True})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write_updates, range(4)))
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    metadata = VersionedTable(spark, output_dir).notes()
    assert (metadata["count"], len(metadata)) == (40, 41)
    assert len(exists_calls) < 15


def test_concurrently_registered_models_get_unique_ids(spark, output_dir):
    def register_line_model(line):
        register_models(
            Warehouse(spark, output_dir, output_dir).table("predictors"),
            {line: {"line": line}},
        )

    run_concurrently(spark, register_line_model, "CDE")
    model_ids, lines = zip(
        *collect_sorted_rows(
            Warehouse(spark, output_dir).read("predictors"), "model_id", "line"
        )
    )
    assert (model_ids, sorted(lines)) == ((1, 2, 3), ["C", "D", "E"])


def test_append_log_compacts_older_partitions(spark, output_dir, monkeypatch):
    def count_first_partition_files():
        return len(log.read("id bigint", ["part=0"]).inputFiles())

    log = AppendLog(spark, output_dir, ["id"], ["part"], keep=0)
    for ids in ([1], [2], [3], [4, 11]):
        log.append_new(make_partitioned_df(spark, *ids))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            log, "_combine", lambda df: df.where("assert_true(id < 4) IS NULL")
        )
        log.append_new(make_partitioned_df(spark, 21))
    assert count_first_partition_files() == 4

    log.append_new(make_partitioned_df(spark, 21))
    assert count_first_partition_files() == 1
    log.append_new(make_partitioned_df(spark, 2, 5))
    assert collect_sorted_rows(log.read("id bigint"), "id") == [1, 2, 3, 4, 5, 11, 21]
    assert not list(Path(output_dir).glob("version=00000000[123]-*"))


def test_compaction_preserves_concurrent_appends_and_defers_to_concurrent_compaction(
    spark, output_dir, monkeypatch
):
    log, concurrent_log = (
        AppendLog(spark, output_dir, ["id"], ["part"]) for _ in range(2)
    )
    for row_id in (1, 2):
        log.append(make_partitioned_df(spark, row_id))
    for concurrent_action, expected_layers in (
        (lambda: concurrent_log.append(make_partitioned_df(spark, 3)), 2),
        (lambda: concurrent_log.compact(["part=0"]), 1),
    ):
        monkeypatch.setattr(
            log, "_combine", lambda df, action=concurrent_action: action() or df
        )
        log.compact(["part=0"])
        assert (
            collect_sorted_rows(log.read("id bigint"), "id"),
            len(log.locations()),
        ) == ([1, 2, 3], expected_layers)


def test_append_log_deduplicates_by_key(spark, output_dir):
    log = AppendLog(spark, output_dir, ["id"], ["part"])
    assert log.read("id bigint").isEmpty()
    log.append_new(make_partitioned_df(spark, 1, 11))
    log.append_new(make_partitioned_df(spark, 11, 12, 21))
    assert collect_sorted_rows(log.read("id bigint")) == [(1,), (11,), (12,), (21,)]
    assert collect_sorted_rows(log.read("id bigint", ["part=1", "part=7"]), "id") == [
        11,
        12,
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(make_partitioned_df(spark, 1), "test").inputFiles()
    )
    with staged(make_partitioned_df(spark, 1), "passing"):
        assert list(Path(checkpoint_dir).glob("railtide-passing-*"))
    assert not list(Path(checkpoint_dir).glob("railtide-passing-*"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_missing_table_can_be_written_but_not_read(spark, tmp_path, output_dir):
    warehouse = Warehouse(spark, str(tmp_path / "mistyped"), output_dir)
    assert warehouse.table("stops").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("stops")
