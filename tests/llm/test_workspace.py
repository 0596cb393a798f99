from pathlib import Path
from urllib.parse import urlparse

import pytest

from railtide.llm.workspace import Workspace, coalesce_like_source
from tests.support import collect_sorted_rows, session_settings

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def count_nonempty_partitions(df):
    return len(
        {
            partition_id
            for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
        }
    )


@pytest.mark.parametrize("own", ["false", "true"])
def test_restores_user_config_when_last_overlapping_workspace_closes(spark, own):
    with session_settings(spark, {SHUFFLE_CLEANUP_CONFIG_KEY: own}):
        first = Workspace(spark).__enter__()
        second = Workspace(spark).__enter__()
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "true"
        second.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == own


def test_workspace_deletes_tables_on_exception(spark):
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        files = [
            Path(urlparse(uri).path)
            for uri in workspace.save(spark.range(3), "numbers").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)


def test_coalesce_scales_partitions_with_source_size_and_preserves_rows(spark):
    cores = max(2, spark.sparkContext.defaultParallelism)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(6 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings), Workspace(spark) as workspace:
        source_df = workspace.save(spark.range(600 * cores), "numbers")
        source_bytes = sum(
            Path(urlparse(uri).path).stat().st_size for uri in source_df.inputFiles()
        )
        counts_df = source_df.groupBy("id").count()
        partition_counts = []
        for scan_tasks in (1, 3 * cores, 12 * cores):
            with session_settings(
                spark,
                {
                    "spark.sql.files.maxPartitionBytes": str(
                        source_bytes // scan_tasks + 1
                    )
                },
            ):
                partition_counts.append(
                    count_nonempty_partitions(
                        coalesce_like_source(counts_df, source_df)
                    )
                )
        assert partition_counts == [cores, 3 * cores, 6 * cores]
        assert sorted(
            collect_sorted_rows(coalesce_like_source(counts_df, source_df))
        ) == sorted(collect_sorted_rows(counts_df))
        assert (
            coalesce_like_source(counts_df, spark.createDataFrame([(1,)], "id long"))
            is counts_df
        )
