"""Tests for warehouse tables, load history, upserts and the shared work folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from furrow import session
from furrow.sources import folders
from furrow.sources.inventory import latest_loads, table_inventory
from furrow.sources.lineage import layers_between
from furrow.sources.upsert import KeyedTable
from furrow.sources.warehouse import MissingTableError, Warehouse
from tests.support import assert_same_rows, create_df

KEYED_SCHEMA = "id int, year int, version int, note string"


@pytest.fixture
def keyed(warehouse):
    return KeyedTable(
        warehouse, "gold", "keyed", KEYED_SCHEMA, ["id", "year"], "version", "year"
    )


def test_replace_overwrites_data_schema_and_all_partitions(spark, warehouse, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    old_df = create_df(spark, "a int, year int", [(1, 2020), (2, 2021)])
    new_df = create_df(spark, "b string, year int", [("x", 2021)])
    assert warehouse.replace("gold", "t", old_df, partition_by=["year"]) == 2
    assert warehouse.replace("gold", "t", new_df, partition_by=["year"]) == 1
    assert warehouse.read("gold", "t").collect() == new_df.collect()


def test_each_layer_replaces_upstream_lineage_columns(spark, warehouse):
    df = spark.range(1).withColumn("_source_file", lit("a.csv"))
    expected = {
        "bronze": {
            "_source_file": "a.csv",
            "_ingested_at": "bronze time",
            "_bronze_layer": True,
        },
        "silver": {"_transformed_at": "silver time", "_silver_layer": True},
        "gold": {"_aggregated_at": "gold time", "_gold_layer": True},
    }
    for layer, lineage in expected.items():
        warehouse.replace(layer, "t", df, run_time=f"{layer} time")
        df = warehouse.read(layer, "t")
        assert df.first().asDict() == {"id": 0, **lineage}


def test_tables_can_be_registered_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="trial")
    warehouse.replace_all(
        "gold", {"t": lambda: spark.range(3), "u": lambda: spark.range(1)}
    )
    assert warehouse.replace("gold", "t", spark.range(2).toDF("n")) == 2
    assert spark.sql("SELECT sum(n) FROM trial_gold.t").first()[0] == 1
    assert Warehouse(spark, str(tmp_path)).read("gold", "t").count() == 2


def test_upserted_tables_are_registered_in_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="merged")
    keyed = KeyedTable(
        warehouse, "gold", "keyed", KEYED_SCHEMA, ["id", "year"], "version", "year"
    )
    for changes in ([], [(1, 2020, 1, "a")], [(1, 2021, 1, "b")]):
        keyed.upsert(create_df(spark, KEYED_SCHEMA, changes))
    assert (
        spark.sql("SELECT sum(year) FROM merged_gold.keyed").first()[0] == 2020 + 2021
    )


def test_failed_replace_all_preserves_previous_table_versions(spark, warehouse):
    def get_row_counts():
        return [df.count() for df in warehouse.read_all("gold", "tu").values()]

    def build_failing_df():
        return spark.range(3).where(raise_error("stopped").isNull())

    warehouse.replace_all("gold", dict.fromkeys("tu", lambda: spark.range(3)))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.replace_all(
            "gold",
            {
                "t": lambda: spark.range(9),
                "u": build_failing_df,
                "new": build_failing_df,
            },
        )
    assert get_row_counts() == [3, 3]
    with pytest.raises(MissingTableError):
        warehouse.read("gold", "new")
    warehouse.replace_all("gold", dict.fromkeys("tu", lambda: spark.range(5)))
    assert get_row_counts() == [5, 5]


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace("gold", "t", spark.range(3))
    for expected in (2, 1):
        filtered_df = warehouse.read("gold", "t").where(col("id") < expected)
        assert warehouse.replace("gold", "t", filtered_df) == expected


def test_inventory_lists_empty_missing_and_unreadable_tables(spark, warehouse):
    df = create_df(spark, "a int, b string", [(None, None), (1, None)])
    for table, table_df in {"full": df, "empty": df.limit(0), "damaged": df}.items():
        warehouse.replace("gold", table, table_df)
    for data_file in Path(warehouse.location("gold", "damaged")).glob("*.parquet"):
        data_file.write_text("deliberately damaged for the test")
    table_names = ["full", "empty", "damaged", "absent"]
    assert_same_rows(
        table_inventory(
            warehouse, "gold", table_names, uncounted={"full": ["a"]}
        ).collect(),
        [
            ("full", "OK", 2, 2, 2),
            ("empty", "OK", 0, 2, 0),
            ("damaged", "FAIL", -1, None, None),
            ("absent", "FAIL", -1, None, None),
        ],
    )


def test_history_records_every_load(spark, warehouse):
    assert latest_loads(warehouse, "bronze", ["t"]).first().version is None
    for table, row_count in [("t", 5), ("t_two", 1), ("t", 0), ("t", 7)]:
        warehouse.replace("bronze", table, spark.range(0, row_count, 1, 1))
    assert warehouse.history("bronze").count() == 4
    loads = latest_loads(warehouse, "bronze", ["t", "t_two", "never"]).collect()
    assert_same_rows(
        [(*load[:-1], load.written_at is not None) for load in loads],
        [
            ("t", 2, "overwrite", 7, 0, 1, True),
            ("t_two", 0, "overwrite", 1, None, 1, True),
            ("never", None, None, None, None, None, False),
        ],
    )


def test_upsert_inserts_updates_and_ignores_older_versions(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.upsert(
        create_df(
            spark,
            KEYED_SCHEMA,
            [(1, 2020, 5, "a"), (2, 2020, 5, "b"), (1, None, 1, "c")],
        )
    )
    changes = [
        (1, 2020, 6, None),
        (2, 2020, 4, "old"),
        (2, None, 1, "d"),
        (2, None, 1, "d"),
    ]
    for batch in (changes, [], changes):
        keyed.upsert(create_df(spark, KEYED_SCHEMA, batch))
    assert_same_rows(
        keyed.read().collect(),
        [(1, 2020, 6, None), (2, 2020, 5, "b"), (1, None, 1, "c"), (2, None, 1, "d")],
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, keyed):
    keyed.upsert(create_df(spark, KEYED_SCHEMA, [(1, 2020, 1, "a"), (1, 2021, 1, "b")]))
    original_files = list(Path(keyed.path, "year=2020").iterdir())
    keyed.upsert(create_df(spark, KEYED_SCHEMA, [(1, 2021, 2, "c")]))
    assert list(Path(keyed.path, "year=2020").iterdir()) == original_files


def test_upsert_into_many_partitions_does_not_rewrite_unaffected_partitions(
    spark, keyed
):
    first_batch = [(1, year, 1, None) for year in range(2000, 2025)]
    second_batch = [(2, year, 1, None) for year in range(2001, 2025)]
    keyed.upsert(create_df(spark, KEYED_SCHEMA, first_batch))
    original_files = list(Path(keyed.path, "year=2000").iterdir())
    keyed.upsert(create_df(spark, KEYED_SCHEMA, second_batch))
    assert_same_rows(keyed.read().collect(), first_batch + second_batch)
    assert list(Path(keyed.path, "year=2000").iterdir()) == original_files


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, keyed, monkeypatch
):
    keyed.upsert(create_df(spark, KEYED_SCHEMA, [(1, 2020, 1, "kept")]))

    def truncate_partition_and_crash(*_):
        empty_df = create_df(spark, KEYED_SCHEMA, []).drop("year")
        empty_df.write.parquet(f"{keyed.path}/year=2020", mode="overwrite")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", truncate_partition_and_crash)
        keyed.upsert(create_df(spark, KEYED_SCHEMA, [(2, 2020, 1, "new")]))
    keyed.upsert(create_df(spark, KEYED_SCHEMA, [(3, 2021, 1, "later")]))
    assert {row.note for row in keyed.read().collect()} == {"kept", "new", "later"}


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first, second = (session.create_work_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(FileExistsError):
        folders.create_temp_folder(spark, first)


def create_stub_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(create_stub_session(master))


def test_local_mode_reuses_temporary_shared_folder():
    first, second = (
        session.get_shared_folder(create_stub_session(master))
        for master in ("local", "local[2]")
    )
    assert first == second and Path(first).is_dir()


def test_concurrent_jobs_propagate_exceptions(spark):
    assert session.run_jobs_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda x: 1 / x, [1, 0])


def test_layers_between_requires_forward_order():
    assert layers_between("silver", "gold") == ("silver", "gold")
    with pytest.raises(ValueError, match="no run"):
        layers_between("gold", "bronze")
