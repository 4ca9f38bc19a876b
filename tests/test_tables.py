from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daybook.sources.scratch import ScratchFolder, get_checkpoint_dir
from daybook.sources.statistics import read_statistics, refresh_statistics
from daybook.sources.tables import Target, IncompleteRewriteError, read_table
from tests.helpers import (
    to_multiset,
    collect_multiset,
    stopping_after_moves,
    stopping_at,
)

SCHEMA = "id int, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [(1, MONDAY), (2, MONDAY), (3, TUESDAY), (4, None)]


def test_create_preserves_existing_table(spark, table):
    target = table(SCHEMA, ROWS)
    assert collect_multiset(
        Target.create(spark, target.name, "other string").read()
    ) == to_multiset(ROWS)


def test_rewrite_clears_selected_partitions_with_no_new_rows(table, frame):
    target = table(SCHEMA, ROWS, ["day"])
    assert (
        target.rewrite(frame(SCHEMA, [(9, MONDAY)]), ~col("day").eqNullSafe(TUESDAY))
        == 1
    )
    assert collect_multiset(target.read()) == to_multiset([(9, MONDAY), (3, TUESDAY)])


def test_rewrite_rejects_partition_filter_on_unpartitioned_table(table, frame):
    target = table(SCHEMA, ROWS)
    with pytest.raises(ValueError, match="no partitions"):
        target.rewrite(frame(SCHEMA, []), col("day") == MONDAY)
    assert collect_multiset(target.read()) == to_multiset(ROWS)


def test_rewrite_preserves_format_and_other_partitions_in_static_overwrite_mode(
    spark, frame
):
    table_clauses = "PARTITIONED BY (day) OPTIONS (partitionOverwriteMode 'STATIC')"
    spark.sql(f"CREATE TABLE insistent ({SCHEMA}) USING orc {table_clauses}")
    target = Target(spark, "insistent")
    target.append(frame(SCHEMA, ROWS))
    target.rewrite(frame(SCHEMA, [(9, MONDAY)]), col("day") == MONDAY)
    assert collect_multiset(target.read()) == to_multiset([(9, MONDAY), *ROWS[2:]])


def test_rejects_empty_string_partition_value(table, frame):
    schema = "id int, country string"
    rows = [(1, None), (2, "IN")]
    target = table(schema, rows, ["country"])
    for write in (target.append, target.rewrite):
        with pytest.raises(Exception, match="cannot hold empty text"):
            write(frame(schema, [(3, "IN"), (4, "")]))
    assert collect_multiset(target.read()) == to_multiset(rows)


def test_partition_values_support_special_characters(table):
    labels = ["a/b=c", "100% +1", "it's", "back\\slash", "IN "]
    target = table(
        "id int, label string", list(enumerate([*labels, "keep"])), ["label"]
    )
    target.rewrite(target.read())
    assert collect_multiset(target.read(), "label") == to_multiset(
        zip([*labels, "keep"])
    )
    target.drop_partitions(target.partitions(col("label").isin(labels)))
    assert collect_multiset(target.read()) == to_multiset([(5, "keep")])


def test_drop_partitions_deletes_external_table_data(spark, frame, tmp_path):
    frame(SCHEMA, ROWS).write.partitionBy("day").saveAsTable(
        "outside", path=str(tmp_path / "t")
    )
    target = Target(spark, "outside")
    target.drop_partitions(target.partitions(~col("day").eqNullSafe(TUESDAY)))
    target.append(frame(SCHEMA, [(8, MONDAY), (9, None)]))
    assert collect_multiset(target.read()) == to_multiset(
        [(3, TUESDAY), (8, MONDAY), (9, None)]
    )
    target.rewrite(target.read().where("id > 3"))
    assert collect_multiset(spark.read.parquet(str(tmp_path / "t"))) == to_multiset(
        [(8, MONDAY), (9, None)]
    )


def staged_files(spark):
    warehouse_dir = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    return {
        file
        for file in warehouse_dir.glob("daybook-*/**/*.parquet")
        if file.stat().st_size
    }


@pytest.mark.parametrize("partition_by", [[], ["day"]])
@pytest.mark.parametrize("moves", [None, 0, 1, 9])
def test_interrupted_rewrite_is_completed_on_next_write(
    spark, table, frame, partition_by, moves
):
    target = table(SCHEMA, ROWS, partition_by)
    initial_staged_files = staged_files(spark)
    with (
        stopping_at(Target, "_exchange")
        if moves is None
        else stopping_after_moves(moves)
    ):
        target.rewrite(target.read().where("id IN (1, 4)"))
    with pytest.raises(IncompleteRewriteError):
        read_table(spark, target.name)

    writer = Target(spark, target.name) if moves == 1 else target
    writer.append(frame(SCHEMA, [(5, MONDAY)]))
    assert collect_multiset(Target(spark, target.name).read()) == to_multiset(
        [(1, MONDAY), (4, None), (5, MONDAY)]
    )
    assert staged_files(spark) <= initial_staged_files


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_failed_write_leaves_table_unchanged(spark, table, partition_by):
    target = table(SCHEMA, ROWS, partition_by)
    initial_staged_files = staged_files(spark)
    with pytest.raises(Exception, match="bad row"):
        target.rewrite(target.read().where("id < 3 OR raise_error('bad row')"))
    target.refresh()
    assert collect_multiset(spark.table(target.name)) == to_multiset(ROWS)
    assert target.rewrite(target.read().where("id < 3")) == 2
    assert collect_multiset(spark.table(target.name)) == to_multiset(ROWS[:2])
    assert staged_files(spark) <= initial_staged_files
    assert not spark.catalog.listTables(pattern="*_staged_*")


def test_refresh_replaces_stale_statistics(spark, table, frame):
    schema = "id int, name string, note string"
    target = table(schema, [(5, "\U0001f695 ", None)])
    with pytest.raises(ValueError, match="no statistics"):
        read_statistics(spark, target.name)
    refresh_statistics(spark, target.name)
    target.append(frame(schema, [(-1, "", None), (None, None, None)]))
    refresh_statistics(spark, target.name)
    assert collect_multiset(read_statistics(spark, target.name)) == to_multiset(
        [
            ("id", 3, 1, "-1", "5", None),
            ("name", 3, 1, None, None, 2),
            ("note", 3, 3, None, None, None),
        ]
    )
    with pytest.raises(AnalysisException):
        refresh_statistics(spark, "no_such_table")


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    other_scratch_df = ScratchFolder(spark).store(spark.range(3))
    with ScratchFolder(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert scratch.store_and_measure(spark.range(5), F.sum("id"))[1] == 10
    assert not Path(urlparse(scratch.path).path).exists()
    assert other_scratch_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
