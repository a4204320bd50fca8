"""Read propensity model for outbound messages, using only features available at send time.

The model starts from the read rate of the message type, then adds effects one factor at a time
(sender, template and so on). Each effect is the level's mean residual, shrunk towards zero. The
shrinkage is estimated from the data (empirical Bayes), so an uninformative factor does little harm.
Each factor takes one aggregation, and its effects stay in a DataFrame to scale to any number of contacts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tallypost.functions.text import is_blank
from tallypost.functions.times import parts_since_epoch
from tallypost.operators.lookups import single_value
from tallypost.operators.skew import salted_join
from tallypost.operators.union import union_all
from tallypost.plans.history import latest_versions, receipt_times
from tallypost.scratch import materialize
from tallypost.sources.stored import StoredTable

# Factors in fitting order. The first is fitted without shrinkage.
FACTORS = ("message_type", "service", "template", "hour", "contact")
MAX_BROADCAST_LEVELS = 1_000_000

_KNOWN_WHEN_SENT = (
    "direction",
    "message_type",
    "content",
    "masked_from_addr",
    "masked_addressees",
    "inserted_at",
)


def extract_features(messages: DataFrame) -> DataFrame:
    """Return each outbound message's ``original_id``, ``inserted_at`` and hashed factors, using only send-time data."""
    features = {
        "message_type": col("message_type"),
        "service": col("masked_from_addr"),
        "template": when(col("message_type") == "template", col("content")),
        "hour": pmod(parts_since_epoch("hour", "inserted_at"), lit(24)),
        "contact": when(~is_blank("masked_addressees"), col("masked_addressees")),
    }
    latest = latest_versions(messages, _KNOWN_WHEN_SENT).dropna(
        subset=["id", "inserted_at"]
    )
    return latest.filter(col("direction") == "outbound").select(
        col("id").alias("original_id"),
        "inserted_at",
        *(
            when(level.isNotNull(), xxhash64(level)).alias(factor)
            for factor, level in features.items()
        ),
    )


def build_labelled_features(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return :func:`extract_features` output for non-failed messages, with the ``was_read`` label."""
    outcomes = receipt_times(statuses).select(
        col("message_id").alias("original_id"), "read_at", "failed_at"
    )
    non_failed = (
        extract_features(messages)
        .join(outcomes, "original_id", "left")
        .filter(col("failed_at").isNull())
    )
    return non_failed.withColumn("was_read", col("read_at").isNotNull()).drop(
        "read_at", "failed_at"
    )


class FactorEffects(NamedTuple):
    """A factor's lookup table of ``effect`` by ``level``, and its number of levels."""

    factor: str
    table: DataFrame
    levels: int


@dataclass(frozen=True)
class ReadPropensityModel:
    """Additive model of read probability: a base read rate plus per-factor effects."""

    base_rate: float
    effects: tuple[FactorEffects, ...] = ()

    @classmethod
    def train(cls, examples: DataFrame) -> ReadPropensityModel:
        """Fit on :func:`build_labelled_features` output, scanned once per factor. Empty input gives a 0.5 base rate."""
        model = cls(
            single_value(examples.agg(coalesce(avg(_label_column()), lit(0.5))))
        )
        for factor in FACTORS:
            if effects := _fit_factor(model.score(examples), factor):
                model = cls(model.base_rate, (*model.effects, effects))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReadPropensityModel:
        model_table = StoredTable(spark, path)
        if not model_table.exists:
            raise FileNotFoundError(f"no model has been saved at {path}")
        level_counts = model_table.notes["levels"].items()
        effects = (
            FactorEffects(factor, model_table.read([factor]).drop("factor"), num_levels)
            for factor, num_levels in level_counts
        )
        return cls(model_table.notes["base_rate"], tuple(effects))

    def save(self, path: str) -> None:
        """Atomically overwrite the model at ``path``."""
        all_effects = union_all(
            table.withColumn("factor", lit(factor)) for factor, table, _ in self.effects
        )
        metadata = {
            "base_rate": self.base_rate,
            "levels": {factor: num_levels for factor, _, num_levels in self.effects},
        }
        StoredTable(all_effects.sparkSession, path).replace(
            all_effects, col("factor"), metadata
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``read_probability`` to :func:`extract_features` output. Null and unseen levels have no effect."""
        estimate = col("read_probability")
        scored = rows.withColumn("read_probability", lit(self.base_rate))
        for factor, table, num_levels in self.effects:
            table = table.withColumnRenamed("level", factor)
            if num_levels <= MAX_BROADCAST_LEVELS:
                scored = scored.join(broadcast(table), factor, "left")
            else:
                scored = salted_join(scored, table, [factor])
            scored = scored.withColumn(
                "read_probability", estimate + coalesce("effect", lit(0.0))
            ).drop("effect")
        clipped = greatest(lit(0.0), least(estimate, lit(1.0)))
        return scored.select(*rows.columns, clipped.alias("read_probability"))


def _fit_factor(scored: DataFrame, factor: str) -> FactorEffects | None:
    """Fit a factor's effects to the current residuals. Return ``None`` if it explains no variance."""
    residual = _label_column() - col("read_probability")
    level_stats = materialize(
        scored.filter(col(factor).isNotNull())
        .groupBy(col(factor).alias("level"))
        .agg(
            count("*").alias("rows"),
            F.sum(residual).alias("total"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    row_count = col("rows")
    residual_sum = col("total")
    # Residuals within a level share only its true effect, so their mean pairwise product estimates the effect variance.
    effect_variance = try_divide(
        F.sum((residual_sum * residual_sum - col("squares")) / row_count),
        F.sum(row_count - 1),
    )
    num_levels, signal, noise = level_stats.agg(
        count("*"), effect_variance, F.sum("squares") / F.sum(row_count)
    ).first()
    if factor == FACTORS[0]:
        shrinkage = 0.0
    elif signal is not None and signal > 0:
        shrinkage = noise / signal
    else:
        return None
    return FactorEffects(
        factor,
        level_stats.select(
            "level", (residual_sum / (row_count + shrinkage)).alias("effect")
        ),
        num_levels,
    )


def _label_column() -> Column:
    return col("was_read").cast("double")
