"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tallypost.functions.arguments import all_of, named
from tallypost.sources.files import read_parquet_footers

MIN_HOT_ROWS_SETTING = "spark.tallypost.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# Expected sample size for the smallest hot key, enough to estimate its row count to within about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# For inputs of up to this many Parquet files, row counts are read from the footers, which may avoid sampling.
_FEW_FILES = 8
_MAX_SKETCHED_KEYS = 1_000

_SALT, _LOOKUP_SALT = "_salt", "_lookup_salt"


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys and their estimated total number of ``rows``.

    These only affect partitioning, so a missed key or a hash collision never changes a result.
    """

    hashes: tuple[int, ...] = ()
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, key_columns: Sequence[Column]) -> Column:
        """Return a predicate matching hot keys. ``key_columns`` must have the same types as during detection."""
        return xxhash64(*key_columns).isin(*self.hashes)


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than the average shuffle partition, and at least :func:`min_hot_rows`.

    By definition there are fewer hot keys than partitions. Counts are estimated from a sample of the
    key columns, which triggers a job, so ``df`` should be a plain scan or materialized.
    """
    min_rows = min_hot_rows(df.sparkSession)
    num_partitions = shuffle_tasks(df.sparkSession)
    if _reads_fewer_rows_than(min_rows, df):
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_keys = (
        df.select(xxhash64(*map(named, keys)).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .limit(num_partitions + 1)
    )
    counts = {key: round(count / fraction) for key, count in top_keys.collect()}
    return select_hot_keys(df.sparkSession, counts.pop(None, 0), counts)


def frequent_keys(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Aggregate (hash, count) pairs for :func:`select_hot_keys`. Needs no extra job when observed during a write."""
    k = min(shuffle_tasks(spark), _MAX_SKETCHED_KEYS)
    return call_function(
        "approx_top_k", xxhash64(*map(named, keys)), lit(k), lit(max(32 * k, 1024))
    )


def select_hot_keys(
    spark: SparkSession, total_rows: int, counts: Mapping[int, int]
) -> HotKeys:
    """Select the hot keys, given row counts per key hash and the table's ``total_rows``."""
    threshold = max(min_hot_rows(spark), total_rows // shuffle_tasks(spark) + 1)
    hot_counts = {key: count for key, count in counts.items() if count >= threshold}
    return HotKeys(tuple(sorted(hot_counts)), sum(hot_counts.values()))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup``, which has few rows per key.

    Rows with a hot key are salted across all tasks, and their lookup rows are replicated per salt.
    Adaptive query execution cannot do this when the lookup comes directly from an aggregation, as most do.
    Pass ``hot`` if the hot keys are already known or cheaper to detect upstream.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    left_keys = [_cast_to_common_type(key, df, lookup) for key in keys]
    lookup_keys = {
        f"_lookup_{position}": _cast_to_common_type(key, lookup, df)
        for position, key in enumerate(keys)
    }
    lookup = lookup.withColumns(lookup_keys).drop(*keys)
    join_conditions = [
        key.eqNullSafe(col(name)) if nulls_match else key == col(name)
        for key, name in zip(left_keys, lookup_keys)
    ]
    if hot is None:
        hot = find_hot_keys(df.select(*left_keys).toDF(*keys), keys)
    if hot:
        num_salts = shuffle_tasks(df.sparkSession)
        num_copies = when(
            hot.contain([col(name) for name in lookup_keys]), num_salts
        ).otherwise(1)
        lookup = lookup.withColumn(
            _LOOKUP_SALT, explode(sequence(lit(0), num_copies - 1))
        )
        df = _assign_salts(df, hot.contain(left_keys), num_salts)
        join_conditions.append(col(_SALT) == col(_LOOKUP_SALT))
    return df.join(lookup, all_of(join_conditions), how).drop(
        *lookup_keys, _SALT, _LOOKUP_SALT
    )


def _cast_to_common_type(key: str, df: DataFrame, other: DataFrame) -> Column:
    """Widen a join key to the common type of both DataFrames, so that equal keys have equal hashes."""
    other_type = other.schema[key].dataType
    if df.schema[key].dataType == other_type:
        return named(key)
    return coalesce(named(key), lit(None).cast(other_type))


def _assign_salts(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    """Salt each partition's hot rows round-robin, which spreads even exact duplicates. Other rows get salt 0.

    Rows are sorted first so that a retried task assigns the same salts.
    """
    sort_columns = [
        (
            named(field.name)
            if isinstance(field.dataType, AtomicType)
            else named(field.name).cast("string")
        )
        for field in df.schema
    ]
    salt = (monotonically_increasing_id() + spark_partition_id()) % num_salts
    sorted_df = df.sortWithinPartitions(
        is_hot, *(when(is_hot, column) for column in sort_columns)
    )
    return sorted_df.withColumn(_SALT, when(is_hot, salt).otherwise(0).cast("int"))


def _reads_fewer_rows_than(threshold: int, df: DataFrame) -> bool:
    """Check footer row counts without running a job. Always False unless the sole source is a few Parquet files."""
    files = df.inputFiles()
    if not 0 < len(files) <= _FEW_FILES or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    has_one_source = (
        df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    )
    return (
        has_one_source
        and sum(footer.rows for footer in read_parquet_footers(df.sparkSession, files))
        < threshold
    )
