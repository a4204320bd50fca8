"""Tests for resolving sources by name through the source registry and the catalog."""

import json

import pytest

from tallypost.sources.catalog import (
    summarize_relations,
    relations_by_pattern,
    relations_by_prefix,
    union_relations,
)
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.stored import TableNotFoundError, StoredTable
from tallypost.sources.values import get_source_values, get_top_source_values
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def shops(spark):
    for schema in ("shop_east", "shop_west"):
        spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(2).write.saveAsTable("shop_east.sales_1")
    spark.range(1).selectExpr("id", "'w' AS till").write.saveAsTable(
        "shop_west.sales_1"
    )
    for view in ("salesman", "sales_tmp", "old_sales_1"):
        spark.sql(
            f"CREATE VIEW shop_east.{view} AS SELECT * FROM shop_east.sales_1 WHERE id = 0"
        )


def test_registry_reads_files_catalog_tables_and_stored_tables(spark, shops, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain.parquet"))
    StoredTable(spark, str(tmp_path / "kept")).replace(spark.range(4))
    locations = {
        "sales": "table:shop_east.sales_1",
        "kept": f"stored:{tmp_path}/kept",
        "gone": "table:no_table",
    }
    (tmp_path / "sources.json").write_text(
        json.dumps({"folder": str(tmp_path), "locations": locations})
    )

    sources = SourceRegistry.at(spark, str(tmp_path / "sources.json"))
    assert [sources.read(name).count() for name in ("sales", "plain", "kept")] == [
        2,
        3,
        4,
    ]
    for name in ("gone", "unlisted"):
        with pytest.raises(TableNotFoundError):
            sources.read(name)


def test_read_stream_supports_catalog_tables_but_not_stored_tables(spark, shops):
    sources = SourceRegistry(
        spark, locations={"sales": "table:shop_east.sales_1", "kept": "stored:anywhere"}
    )
    assert sources.read_stream("sales").isStreaming
    with pytest.raises(ValueError, match="stream"):
        sources.read_stream("kept")
    with pytest.raises(TableNotFoundError, match="unlisted"):
        sources.read_stream("unlisted")


def test_missing_source_returns_default_or_raises(spark, tmp_path):
    sources = SourceRegistry.at(spark, str(tmp_path))
    assert get_source_values(sources, "messages", "content", default=["hi"]) == ["hi"]
    assert collect_sorted_rows(
        get_top_source_values(sources, "messages", "content", 5, default=["hi"])
    ) == [(1, "hi", 0)]
    with pytest.raises(TableNotFoundError):
        get_source_values(sources, "messages", "content")
    with pytest.raises(TableNotFoundError):
        get_top_source_values(sources, "messages", "content", 5)


def test_underscore_in_prefix_is_single_character_wildcard(spark, shops):
    relations = relations_by_prefix(spark, "shop_east", "SALES_", exclude="%TMP")
    assert collect_sorted_rows(summarize_relations(spark, relations)) == [
        ("sales_1", "table", 2),
        ("salesman", "view", 1),
    ]
    assert (
        collect_sorted_rows(
            summarize_relations(
                spark, relations_by_prefix(spark, "shop_east", "nothing")
            )
        )
        == []
    )


def test_union_across_schemas_labels_rows_with_qualified_table_name(spark, shops):
    union_df = union_relations(
        spark, relations_by_pattern(spark, "shop%", "sales_1"), where="id = 0"
    )
    assert collect_sorted_rows(union_df) == [
        ("shop_east.sales_1", 0, None),
        ("shop_west.sales_1", 0, "w"),
    ]
