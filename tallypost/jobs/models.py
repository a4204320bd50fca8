"""Build the models from the raw tables: staging views, history, dimension and audit log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallypost.functions.times import as_utc
from tallypost.jobs.audit_log import AuditLog
from tallypost.jobs.warehouse import AUDIT_LOG, DIMENSION, HISTORY, Warehouse
from tallypost.operators.skew import HotKeys
from tallypost.operators.union import union_all
from tallypost.parallel import map_concurrently
from tallypost.plans.audit import build_audit_entries
from tallypost.plans.history import message_history
from tallypost.plans.staging import stage_messages, stage_statuses
from tallypost.sources.registry import SourceRegistry

log = logging.getLogger(__name__)

# Metadata key that records which run last wrote a table.
RUN_NOTE = "run"


@dataclass(frozen=True)
class Build:
    """Context for one run of the models. With ``resume``, tables that this run already wrote are skipped."""

    sources: SourceRegistry
    warehouse: Warehouse
    run_time: datetime
    resume: bool = False

    @property
    def notes(self) -> dict[str, str]:
        return {RUN_NOTE: as_utc(self.run_time).isoformat()}

    def has_written(self, name: str) -> bool:
        return (
            self.resume
            and self.warehouse.table(name).notes.get(RUN_NOTE) == self.notes[RUN_NOTE]
        )

    @property
    def messages(self) -> DataFrame:
        return self.sources.read("messages")

    @property
    def statuses(self) -> DataFrame:
        return self.sources.read("statuses")

    @property
    def hot_messages(self) -> HotKeys | None:
        return self.sources.hot_messages("statuses")

    @property
    def history(self) -> DataFrame:
        return self.warehouse.table(HISTORY).read()


class Model(NamedTuple):
    """A named query materialized as a ``view``, a ``table`` or an ``incremental`` log."""

    name: str
    kind: str
    rows: Callable[[Build], DataFrame]


class ModelResult(NamedTuple):
    """A model's outcome (``built``, ``failed`` or ``skipped``), with its DataFrame or error."""

    model: Model
    outcome: str
    rows: DataFrame | None = None
    error: Exception | None = None


class BuildFailed(RuntimeError):
    """Raised when any model fails. ``results`` holds the outcome of every model."""

    def __init__(self, results: Sequence[ModelResult]) -> None:
        super().__init__(
            ", ".join(f"{result.model.name}: {result.outcome}" for result in results)
        )
        self.results = results


# Each layer depends on all of the previous layer. Models within a layer are built concurrently.
LAYERS = {
    "staging": (
        Model("stage_messages", "view", lambda build: stage_messages(build.messages)),
        Model(
            "stage_statuses",
            "view",
            lambda build: stage_statuses(build.statuses, build.hot_messages),
        ),
    ),
    "intermediate": (
        Model(
            HISTORY,
            "table",
            lambda build: message_history(build.messages, build.statuses),
        ),
    ),
    "marts": (
        Model(DIMENSION, "table", lambda build: build.history),
        Model(
            AUDIT_LOG,
            "incremental",
            lambda build: build_audit_entries(
                build.messages, build.history, build.run_time
            ),
        ),
    ),
}


def build_models(build: Build, last_layer: str = "marts") -> list[ModelResult]:
    """Build the layers up to and including ``last_layer``.

    If a model fails, it keeps its existing data and the rest of its layer still runs. Downstream
    layers are skipped, and :class:`BuildFailed` is raised.
    """
    results: list[ModelResult] = []
    errors: list[Exception] = []
    for models in list(LAYERS.values())[: list(LAYERS).index(last_layer) + 1]:
        if errors:
            results += [ModelResult(model, "skipped") for model in models]
        else:
            results += map_concurrently(
                build.warehouse.spark,
                lambda model: _try_build_model(build, model),
                models,
            )
            errors = [result.error for result in results if result.error]
    if errors:
        raise BuildFailed(results) from errors[0]
    return results


def row_counts(results: Sequence[ModelResult]) -> DataFrame:
    """Return ``model``, ``kind`` and ``row_count`` for each built model, using a single query."""
    return union_all(
        df.agg(
            lit(model.name).alias("model"),
            lit(model.kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for model, _, df, _ in results
    )


def _try_build_model(build: Build, model: Model) -> ModelResult:
    try:
        return ModelResult(model, "built", _materialize(build, model))
    except Exception as error:
        log.error("the model %s failed: %s", model.name, error)
        return ModelResult(model, "failed", error=error)


def _materialize(build: Build, model: Model) -> DataFrame:
    if model.kind == "view":
        df = model.rows(build)
        df.createOrReplaceTempView(model.name)
        return df
    table = build.warehouse.table(model.name)
    if build.has_written(model.name):
        log.info("%s is left as this run wrote it before", model.name)
    elif model.kind == "incremental":
        AuditLog(table).add(model.rows(build), build.notes)
    else:
        table.replace(model.rows(build), notes=build.notes)
    return table.read()
