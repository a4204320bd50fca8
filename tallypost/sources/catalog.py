"""Look up tables and views in the Spark catalog by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, count, lit

from tallypost.functions.arguments import quoted
from tallypost.operators.series import literal_dataframe
from tallypost.operators.union import union_aligned, union_all

# Maps catalog table types to Relation.kind values.
RELATION_KINDS = {"MANAGED": "table", "EXTERNAL": "external", "VIEW": "view"}


@dataclass(frozen=True, order=True)
class Relation:
    """A table or view. ``kind`` is ``table``, ``external`` or ``view``."""

    schema: str
    name: str
    kind: str
    catalog: str

    @property
    def identifier(self) -> str:
        return _qualified_name(self.catalog, self.schema, self.name)


def relations_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
) -> list[Relation]:
    """Return relations matching the schema and table patterns, skipping names that match ``exclude``.

    Patterns use case-insensitive LIKE syntax: ``%`` matches any string and ``_`` any single character.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    schemas_df = spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}").select(
        btrim("namespace", lit("`")).alias("name")
    )
    name_col = col("tableName")
    is_match = (
        ~col("isTemporary") & name_col.ilike(table_pattern) & ~name_col.ilike(exclude)
    )
    relations = []
    for (schema,) in schemas_df.filter(col("name").ilike(schema_pattern)).collect():
        tables_df = spark.sql(f"SHOW TABLES IN {_qualified_name(catalog, schema)}")
        for (table,) in tables_df.filter(is_match).select(name_col).collect():
            table_type = spark.catalog.getTable(
                _qualified_name(catalog, schema, table)
            ).tableType
            relations.append(
                Relation(
                    schema,
                    table,
                    RELATION_KINDS.get(table_type, table_type.lower()),
                    catalog,
                )
            )
    return sorted(relations)


def relations_by_prefix(
    spark: SparkSession,
    schema: str,
    prefix: str,
    exclude: str = "",
    catalog: str | None = None,
) -> list[Relation]:
    """Return relations whose name starts with ``prefix``. ``_`` still acts as a single-character wildcard."""
    return relations_by_pattern(spark, schema, f"{prefix}%", exclude, catalog)


def union_relations(
    spark: SparkSession, relations: Sequence[Relation], **options: Any
) -> DataFrame:
    """Union relations with :func:`union_aligned`. Names are schema-qualified only if they span multiple schemas."""
    is_single_schema = len({relation.schema for relation in relations}) == 1
    names = [
        relation.name if is_single_schema else f"{relation.schema}.{relation.name}"
        for relation in relations
    ]
    inputs = {
        name.lower(): spark.table(relation.identifier)
        for name, relation in zip(names, relations)
    }
    return union_aligned(inputs, **options)


def summarize_relations(
    spark: SparkSession, relations: Sequence[Relation]
) -> DataFrame:
    """Return ``table_name``, ``table_type`` and ``row_count`` for each relation, computed in a single job."""
    if not relations:
        return literal_dataframe(
            spark, [], "table_name string, table_type string, row_count long"
        )
    return union_all(
        spark.table(relation.identifier).agg(
            lit(relation.name.lower()).alias("table_name"),
            lit(relation.kind).alias("table_type"),
            count("*").alias("row_count"),
        )
        for relation in relations
    )


def _qualified_name(*parts: str) -> str:
    return ".".join(map(quoted, parts))
