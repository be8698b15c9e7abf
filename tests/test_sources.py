"""Tests for reading and loading raw extracts and for managing the checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from chainmart.models import views
from chainmart.plain_sql import get_standalone_sql
from chainmart.plans.load import load_raw_sources
from chainmart.session import checkpoint_dir, materialize, materialize_result
from chainmart.sources.extracts import Extracts, MissingSourceError, stream_extract
from chainmart.sources.files import Folder
from chainmart.sources.schemas import SOURCES
from chainmart.sources.warehouse import Warehouse
from chainmart.streaming.shipments import ShipmentMilestones
from tests.comparing import assert_matches_sql, assert_same_rows, create_raw_df


def test_load_preserves_values_and_overwrites_previous_loads(
    spark, empty_dir, hostile_dir, tmp_path
):
    empty_load_report = load_raw_sources(spark, empty_dir, str(tmp_path)).collect()
    assert len(empty_load_report) == sum(map(len, SOURCES.values()))
    assert {row[2:] for row in empty_load_report} == {(0, 0, 0, None)}

    for _ in range(2):
        report_df = load_raw_sources(spark, hostile_dir, str(tmp_path))
    assert_matches_sql(report_df, get_standalone_sql("load_raw_sources"), hostile_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    assert set(warehouse.tables()) == set(SOURCES)
    assert_matches_sql(
        warehouse.read("sales_orders_raw"),
        "SELECT * FROM sales_orders_raw",
        hostile_dir,
    )
    assert_matches_sql(
        views.dim_suppliers(spark, warehouse.path),
        get_standalone_sql("dim_suppliers"),
        hostile_dir,
    )

    partners_df = (
        Extracts(spark, warehouse.path)
        .read("partners_raw")
        .select("partner_type", "partner_id", "region")
    )
    expected_sql = "SELECT partner_type, partner_id, region FROM partners_raw WHERE partner_type <> 'agent'"
    assert_matches_sql(partners_df, expected_sql, hostile_dir)


def test_load_reports_all_missing_sources_and_columns_without_writing(
    spark, tiny_dir, tmp_path
):
    events_df = Extracts(spark, tiny_dir).read("shipment_events_raw")
    invalid_df = events_df.drop("event_type").withColumn("event_status", lit(1))
    invalid_df.write.parquet(f"{tmp_path}/source/shipment_events_raw.parquet")
    (tmp_path / "source" / "shipments_raw.parquet").mkdir()
    with pytest.raises(MissingSourceError) as exc_info:
        load_raw_sources(spark, f"{tmp_path}/source", f"{tmp_path}/warehouse")
    assert "shipment_events_raw lacks the text columns event_type, event_status" in str(
        exc_info.value
    )
    assert "Extract shipments_raw can't be read" in str(exc_info.value)
    assert "Extract products_raw is not in" in str(exc_info.value)
    assert "partners_raw" in str(exc_info.value)
    assert not (tmp_path / "warehouse").exists()

    with pytest.raises(MissingSourceError, match="event_type, event_status"):
        views.stg_shipment_events(spark, f"{tmp_path}/source")
    with pytest.raises(MissingSourceError, match="event_type, event_status"):
        stream_extract(
            spark,
            "shipment_events_raw",
            f"{tmp_path}/source/shipment_events_raw.parquet",
        )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_read_fails_when_one_file_is_missing_a_column(spark, tmp_path, file_format):
    events_df = create_raw_df(spark, "shipment_events_raw", {})
    extract_dir = f"{tmp_path}/shipment_events_raw.{file_format}"
    events_df.write.save(extract_dir, file_format)
    extracts = Extracts(spark, str(tmp_path))
    assert extracts.read("shipment_events_raw").collect() == events_df.collect()

    events_df.drop("event_type").write.save(extract_dir, file_format, "append")
    with pytest.raises(
        Exception, match="shipment_events_raw lacks the text columns event_type"
    ):
        extracts.read("shipment_events_raw").filter(
            "event_type = 'DELIVERED'"
        ).collect()


def test_stream_fails_when_new_file_is_missing_a_column(spark, tmp_path):
    events_df = create_raw_df(spark, "shipment_events_raw", {})
    landing_dir = f"{tmp_path}/landing"
    events_df.write.parquet(landing_dir)
    stream_df = stream_extract(spark, "shipment_events_raw", landing_dir)
    events_df.drop("event_type").write.parquet(landing_dir, "append")
    with pytest.raises(
        Exception, match="shipment_events_raw lacks the text columns event_type"
    ):
        ShipmentMilestones(spark, tmp_path / "job").catch_up(stream_df)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_read_matches_columns_by_name_and_ignores_extra_columns(
    spark, hostile_dir, tmp_path, file_format
):
    events_df = Extracts(spark, hostile_dir).read("shipment_events_raw")
    reordered_df = events_df.select(
        lit(1).alias("surplus"), *reversed(events_df.columns)
    )
    write_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    reordered_df.write.save(
        f"{tmp_path}/shipment_events_raw.{file_format}",
        format=file_format,
        **write_options,
    )

    extracts = Extracts(spark, str(tmp_path))
    extracts.verify(["shipment_events_raw"])
    assert extracts.read("shipment_events_raw").dtypes == events_df.dtypes
    assert_same_rows(
        extracts.read("shipment_events_raw").collect(), events_df.collect()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(cluster_session)


def test_materialize_result_removes_only_intermediate_checkpoints(spark):
    def list_checkpoints() -> set[str]:
        return set(Folder(spark, checkpoint_dir(spark)).names())

    def double_ids(df):
        return materialize(df.selectExpr("2 * id AS id"))

    input_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    result_df = materialize_result(
        lambda: double_ids(materialize_result(lambda: double_ids(input_df)))
    )
    with pytest.raises(ZeroDivisionError):
        materialize_result(lambda: double_ids(input_df).limit(1 // 0))
    assert len(list_checkpoints() - initial_checkpoints) == 1
    assert sorted(row.id for row in result_df.union(input_df).collect()) == [
        0,
        0,
        1,
        2,
        4,
        8,
    ]
