"""Tests for result store collections, keyed tables and scratch storage."""

import json
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    WriterCommitMessage,
)

from dockpulse.jobs.batch import run_batch
from dockpulse.jobs.upkeep import check_store
from dockpulse.sources.files import Folder
from dockpulse.sources.keyed_table import KeyedTable
from dockpulse.sources.loads import Load
from dockpulse.sources.scratch import ScratchFolder, materialize, get_shared_root
from dockpulse.sources.store import Store
from tests.faults import crash_in
from tests.rows import make_df, make_snapshot, make_snapshots_df, collect_sorted_tuples

STOCK_SCHEMA = "name string, bikes bigint"


@pytest.fixture
def document_store(spark, tmp_path):
    """Return a store backed by a fake connector that generates missing IDs and upserts by ID."""

    class Collection:
        def __init__(self, options):
            self.folder = Path(options["database"], options["collection"])

        def write(self, rows):
            self.folder.mkdir(parents=True, exist_ok=True)
            for row in rows:
                document = {"_id": uuid.uuid4().hex, **row.asDict()}
                filename = uuid.uuid5(uuid.NAMESPACE_OID, document["_id"]).hex
                (self.folder / filename).write_text(json.dumps(document))
            return WriterCommitMessage()

    class Reader(Collection, DataSourceReader):
        def read(self, partition):
            for path in self.folder.iterdir():
                yield tuple(json.loads(path.read_text()).values())

    class Writer(Collection, DataSourceWriter):
        def __init__(self, options, overwrite):
            super().__init__(options)
            self.replaced = list(self.folder.glob("*")) if overwrite else []

        def commit(self, messages):
            for path in self.replaced:
                path.unlink()

    class StreamWriter(Collection, DataSourceStreamWriter):
        pass

    class Documents(DataSource):
        def schema(self):
            return f"_id string, {STOCK_SCHEMA}"

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options, overwrite)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    spark.dataSource.register(Documents)
    return Store(format="Documents", options={"database": str(tmp_path / "database")})


def add_bikes(rows):
    return rows.groupBy("name").agg(F.sum("bikes").alias("bikes"))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_appended_rows_round_trip(spark, tmp_path, file_format):
    stock_rows = [(None, None), ("", 0), ('É "x" \n', 5), ("Station A", 10)]
    snapshots_df = make_snapshots_df(
        spark, *(make_snapshot(0, bikes, name=name) for name, bikes in stock_rows)
    )
    stored_df = check_store(snapshots_df, Store(str(tmp_path), file_format))
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        make_df(spark, stock_rows * 2, STOCK_SCHEMA)
    )


def test_read_passes_connector_options_and_drops_id_by_default(spark, document_store):
    make_df(spark, [("Quay", 1)], STOCK_SCHEMA).write.format("Documents").mode(
        "append"
    ).save(collection="stock", **document_store.options)
    assert collect_sorted_tuples(document_store.read(spark, "stock")) == [("Quay", 1)]
    assert "_id" in document_store.read(spark, "stock", keep_id=True).columns


def test_repr_does_not_expose_options():
    # The password is made up for the test.
    assert "sesame" not in repr(Store(format="jdbc", options={"password": "sesame"}))


def test_merge_is_idempotent_per_load_id(spark, table_path):
    stock_df = make_df(spark, [("Quay", 1), (None, 2)], STOCK_SCHEMA)
    for load_id in ("first", "second", "first"):
        KeyedTable(spark, table_path).merge(stock_df, Load(load_id), add_bikes)
    assert collect_sorted_tuples(
        KeyedTable(spark, table_path).read(stock_df.schema)
    ) == [(None, 4), ("Quay", 2)]


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(Folder, "create", 1), (KeyedTable, "_publish_staged", 2), (Folder, "create", 2)],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_interrupted_merge_is_applied_exactly_once_after_retry(
    spark, table_path, owner, step, call
):
    table = KeyedTable(spark, table_path)
    stock_df = make_df(spark, [("Quay", 1)], STOCK_SCHEMA)
    table.merge(stock_df, Load("first"), add_bikes)
    with crash_in(owner, step, call=call):
        table.merge(stock_df, Load("second"), add_bikes)
    for load_id in ("third", "second"):
        table.merge(stock_df, Load(load_id), add_bikes)
    assert collect_sorted_tuples(table.read(stock_df.schema)) == [("Quay", 3)]


def test_merge_rewrites_only_affected_shards(spark, table_path):
    table = KeyedTable(spark, table_path)
    shard = length("name")
    stock_df = make_df(spark, [("Quay", 1), ("Bridge", 2)], STOCK_SCHEMA)
    table.merge(stock_df, Load("first"), add_bikes, shard)
    unaffected_files = set(Path(table_path, "rows", "shard=6").iterdir())
    table.merge(stock_df.filter("bikes = 1"), Load("second"), add_bikes, shard)
    assert set(Path(table_path, "rows", "shard=6").iterdir()) == unaffected_files
    assert collect_sorted_tuples(table.read(stock_df.schema)) == [
        ("Bridge", 2),
        ("Quay", 2),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_removes_only_its_own_directory(spark):
    with ScratchFolder(spark) as outer_folder:
        with ScratchFolder(spark) as inner_folder:
            assert inner_folder.exists()
        assert outer_folder.exists() and not inner_folder.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
