"""Find and vacuum unreferenced warehouse files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from tallypost.jobs.warehouse import AREAS, Warehouse
from tallypost.operators.series import literal_dataframe
from tallypost.operators.union import union_all
from tallypost.sources.files import HadoopFileSystem
from tallypost.sources.schemas import SHEETS
from tallypost.sources.stored import StoredTable


def superseded(warehouse: Warehouse) -> list[str]:
    """List the paths of replaced table versions and partitions, failed writes, old manifests and old landed revisions.

    Call this only while no job is running, since an in-progress write looks like a failed write.
    """
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    tables = (
        table
        for area in AREAS
        for table in _find_tables(warehouse, fs, f"{warehouse.root}/{area}")
    )
    stale_table_paths = [
        path
        for table in tables
        for path in (*table.unused_folders(), *table.old_manifests())
    ]
    return sorted([*stale_table_paths, *warehouse.landing.unused_paths()])


def vacuum_warehouse(warehouse: Warehouse) -> list[str]:
    """Delete and return the :func:`superseded` paths of a scratch warehouse created by this run.

    Live data is never touched, so this is safe to interrupt. The library never deletes from a
    caller-provided folder: pass the list of paths to the storage system's own tools instead.
    """
    if not warehouse.is_scratch:
        raise PermissionError(
            f"this run did not make {warehouse.root}, so it only lists what is superseded there"
        )
    fs = HadoopFileSystem(warehouse.spark, warehouse.root)
    paths = superseded(warehouse)
    for path in paths:
        fs.remove(path)
    return paths


def storage_report(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Count reader-visible ``live_rows`` and total ``stored_rows`` for each landed export and given table (``item``).

    When an item's live and stored files are identical, a single scan provides both counts.
    """
    landing, dfs_by_item = warehouse.landing, {}
    for export in (export for sheet in SHEETS for export in landing.exports(sheet)):
        dfs_by_item[export.name] = [
            landing.read(export.sheet, revisions)
            for revisions in ([export], landing.revisions(export))
        ]
    for name in tables:
        table = warehouse.table(name)
        dfs_by_item[name] = [
            table.read() if table.exists else None,
            table.read_every_file(),
        ]

    flagged_dfs = [
        df.select(
            lit(item).alias("item"),
            lit(is_live).alias("is_live"),
            lit(is_stored).alias("is_stored"),
        )
        for item, pair in dfs_by_item.items()
        for df, is_live, is_stored in _plan_scans(*pair)
        if df is not None
    ]
    schema = "item string, is_live boolean, is_stored boolean"
    items_df = literal_dataframe(
        warehouse.spark, [(item, False, False) for item in dfs_by_item], schema
    )
    counts = count_if("is_live").alias("live_rows"), count_if("is_stored").alias(
        "stored_rows"
    )
    return union_all([items_df, *flagged_dfs]).groupBy("item").agg(*counts)


def _plan_scans(
    live_df: DataFrame | None, stored_df: DataFrame | None
) -> list[tuple[DataFrame | None, bool, bool]]:
    """Return the scans needed for an item as ``(df, is_live, is_stored)`` tuples."""
    if (
        live_df is not None
        and stored_df is not None
        and sorted(live_df.inputFiles()) == sorted(stored_df.inputFiles())
    ):
        return [(stored_df, True, True)]
    return [(live_df, True, False), (stored_df, False, True)]


def _find_tables(
    warehouse: Warehouse, fs: HadoopFileSystem, folder: str
) -> Iterator[StoredTable]:
    subfolders = set(fs.folders_in(folder))
    if "data" in subfolders:
        yield StoredTable(warehouse.spark, folder)
    for name in sorted(subfolders - {"data", "versions", "checkpoint"}):
        yield from _find_tables(warehouse, fs, f"{folder}/{name}")
