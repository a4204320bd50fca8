"""Run a suite of declarative data quality checks and store the failing rows."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from operator import eq, ge, gt, le, lt, ne
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from tallypost.functions.arguments import any_of
from tallypost.functions.text import matching_labels
from tallypost.operators.series import literal_dataframe
from tallypost.parallel import map_concurrently
from tallypost.quality import drift, groups, rows, sequences, tables
from tallypost.sources.files import HadoopFileSystem
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.stored import StoredTable

ROW_RULES: Mapping[str, Callable[..., Column]] = {
    "not_null": rows.is_null,
    "accepted_range": rows.is_out_of_range,
    "not_empty_string": rows.is_empty_string,
    "expression_is_true": rows.is_untrue,
    "equal_values": rows.is_unequal,
}
TABLE_RULES: Mapping[str, Callable[..., DataFrame]] = {
    "unique": groups.unique,
    "unique_combination": groups.unique_combination,
    "accepted_values": groups.accepted_values,
    "not_accepted_values": groups.not_accepted_values,
    "at_least_one": groups.at_least_one,
    "not_constant": groups.not_constant,
    "not_null_proportion": groups.not_null_proportion,
    "recency": groups.recency,
    "distribution_drift": drift.distribution_drift,
    "sequential_values": sequences.sequential_values,
    "consecutive_days": sequences.consecutive_days,
    "exclusive_ranges": sequences.exclusive_ranges,
    "relationships": tables.relationships,
    "cardinality_equality": tables.cardinality_equality,
    "equality": tables.equality,
    "equal_rowcount": tables.equal_rowcount,
    "fewer_rows_than": tables.fewer_rows_than,
    "column_set": tables.column_set,
}
DEFAULT_FAILURE_EXPRESSIONS = {
    "equality": tables.EQUALITY_FAILURES_EXPR,
    "equal_rowcount": tables.EQUAL_ROWCOUNT_FAILURES_EXPR,
    "fewer_rows_than": tables.FEWER_ROWS_FAILURES_EXPR,
}
# Ordered from least to most severe. "error" means the check could not be run.
OUTCOMES = ("pass", "warn", "fail", "error")

_COMPARISONS = {"<=": le, ">=": ge, "!=": ne, "=": eq, "<": lt, ">": gt}
_CHECK_NAME = "_check_name"


@dataclass(frozen=True)
class Check:
    """A data quality check on the source ``table``, optionally filtered by the SQL predicate ``where``.

    ``rule`` is a key of :data:`ROW_RULES` or :data:`TABLE_RULES`, or a custom function that takes a
    DataFrame and returns its failing rows. The rule is called with ``arguments``, in which ``other``
    names a second source. ``score`` is a SQL aggregate that computes the failure count from the
    failing rows. The check fails if that count meets ``error_if`` and the severity is ``error``;
    otherwise it warns if the count meets ``warn_if``.
    """

    name: str
    table: str
    rule: str | Callable[..., DataFrame]
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: str | None = None
    severity: str = "error"
    error_if: str = "!= 0"
    warn_if: str = "!= 0"
    score: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"a check's name may hold only letters, digits and underscores: {self.name!r}"
            )
        if not (
            callable(self.rule) or self.rule in ROW_RULES or self.rule in TABLE_RULES
        ):
            raise ValueError(f"check {self.name!r} has the unknown rule {self.rule!r}")
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"the severity of check {self.name!r} must be 'error' or 'warn'"
            )
        _meets_threshold(0, self.error_if)
        _meets_threshold(0, self.warn_if)

    def outcome(self, failures: int) -> str:
        if self.severity == "error" and _meets_threshold(failures, self.error_if):
            return "fail"
        return "warn" if _meets_threshold(failures, self.warn_if) else "pass"


class CheckResult(NamedTuple):
    """The result of one check. If it could not be run, only the name, outcome and ``error`` are set."""

    check_name: str
    failures: int | None
    outcome: str
    failing_rows: DataFrame | None = None
    error: str | None = None


@dataclass(frozen=True)
class SuiteResult:
    """The results of a suite's checks, in declaration order."""

    results: Sequence[CheckResult]

    @property
    def verdict(self) -> str:
        """The most severe outcome across all checks."""
        return max(
            (result.outcome for result in self.results),
            key=OUTCOMES.index,
            default="pass",
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per check with ``check_name``, ``failures`` and ``outcome``."""
        outcomes = [
            (result.check_name, result.failures, result.outcome)
            for result in self.results
        ]
        return literal_dataframe(
            spark, outcomes, "check_name string, failures long, outcome string"
        )


def read_checks(spark: SparkSession, path: str) -> list[Check]:
    """Load checks from a JSON file containing a list of objects with the fields of :class:`Check`."""
    return [
        Check(**entry)
        for entry in json.loads(HadoopFileSystem(spark, path).read_text(path))
    ]


def run_suite(
    sources: SourceRegistry,
    checks: Sequence[Check],
    output_dir: str,
    run_time: datetime,
) -> SuiteResult:
    """Run all checks concurrently and write their failing rows and a summary to ``output_dir``.

    Row-level rules on the same table share one scan. A check that fails or raises does not stop the
    others. Failing rows are usually sparse across partitions, so they are rebalanced into evenly
    sized files.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ValueError("the names of checks must differ")
    checks_by_subpath: dict[str, list[Check]] = defaultdict(list)
    for check in checks:
        checks_by_subpath[
            (
                f"by_table/{check.table}"
                if check.rule in ROW_RULES
                else f"by_check/{check.name}"
            )
        ].append(check)

    def run_batch(subpath: str) -> list[CheckResult]:
        return _run_with_error_isolation(
            sources, checks_by_subpath[subpath], output_dir, subpath, run_time
        )

    results = {
        result.check_name: result
        for batch in map_concurrently(sources.spark, run_batch, checks_by_subpath)
        for result in batch
    }
    suite_result = SuiteResult([results[check.name] for check in checks])
    metadata = {"verdict": suite_result.verdict, "run_time": run_time.isoformat()}
    StoredTable(sources.spark, f"{output_dir}/summary").replace(
        suite_result.summary(sources.spark), notes=metadata
    )
    return suite_result


def _run_with_error_isolation(
    sources: SourceRegistry,
    checks: Sequence[Check],
    output_dir: str,
    subpath: str,
    run_time: datetime,
) -> list[CheckResult]:
    """Run checks as a batch. If the batch raises, retry each check individually to isolate the error."""
    try:
        failures_table = StoredTable(sources.spark, f"{output_dir}/{subpath}")
        if checks[0].rule in ROW_RULES:
            failing_rows_by_check = _store_row_failures(sources, checks, failures_table)
        else:
            failing_rows_by_check = _store_table_failures(
                sources, checks[0], failures_table, run_time
            )
        return [
            _score_check(check, failing_rows_by_check[check.name]) for check in checks
        ]
    except Exception as error:
        if len(checks) == 1:
            return [CheckResult(checks[0].name, None, "error", error=str(error))]
    return [
        _run_with_error_isolation(
            sources, [check], output_dir, f"by_check/{check.name}", run_time
        )[0]
        for check in checks
    ]


def _store_row_failures(
    sources: SourceRegistry, checks: Sequence[Check], failures_table: StoredTable
) -> dict[str, DataFrame]:
    failure_conditions = {
        check.name: expr(check.where or "true")
        & ROW_RULES[check.rule](**check.arguments)
        for check in checks
    }
    failing_df = sources.read(checks[0].table, declared=False).filter(
        any_of(failure_conditions.values())
    )
    labeled_df = failing_df.withColumn(
        _CHECK_NAME, explode(matching_labels(failure_conditions))
    )
    failures_table.replace(labeled_df.hint("rebalance", _CHECK_NAME), col(_CHECK_NAME))
    return {
        check.name: failures_table.read([check.name]).drop(_CHECK_NAME)
        for check in checks
    }


def _store_table_failures(
    sources: SourceRegistry,
    check: Check,
    failures_table: StoredTable,
    run_time: datetime,
) -> dict[str, DataFrame]:
    arguments = dict(check.arguments)
    if "other" in arguments:
        arguments["other"] = sources.read(arguments["other"], declared=False)
    if check.rule == "recency":
        arguments.setdefault("as_of", run_time)
    rule = check.rule if callable(check.rule) else TABLE_RULES[check.rule]
    failing_df = rule(
        sources.read(check.table, declared=False).filter(check.where or "true"),
        **arguments,
    )
    failures_table.replace(failing_df.hint("rebalance"))
    return {check.name: failures_table.read()}


def _score_check(check: Check, failing_df: DataFrame) -> CheckResult:
    failures_expr = check.score or DEFAULT_FAILURE_EXPRESSIONS.get(
        check.rule, "count(*)"
    )
    failures = int(failing_df.agg(expr(failures_expr)).first()[0] or 0)
    return CheckResult(check.name, failures, check.outcome(failures), failing_df)


def _meets_threshold(failures: int, condition: str) -> bool:
    match = re.fullmatch(rf"\s*({'|'.join(_COMPARISONS)})\s*([0-9]+)\s*", condition)
    if not match:
        raise ValueError(
            f"a threshold is a comparison with a whole number, such as '> 10', not {condition!r}"
        )
    return _COMPARISONS[match[1]](failures, int(match[2]))
