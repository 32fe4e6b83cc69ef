"""Fact-to-dimension joins that handle skewed keys and dimensions of any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, prod
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from quayside.functions.columns import named, quoted
from quayside.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    collect_hot_keys,
    is_broadcastable,
    shuffle_partitions,
)

_SALTS_PER_PARTITION = 8
_GRID_CELL_BYTES = 48 << 20
_BROADCASTS_PER_SLICE = 4
_FILTER_WORDS = 1 << 19


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join on identically named key columns using null-safe equality.

    Adaptive query execution (AQE) splits skewed join partitions only if both sides are freshly
    shuffled and no later step relies on the join's partitioning. A regular join with a table just
    grouped by the key breaks that condition. A null-safe join is partitioned by its own
    expressions, so its skewed partitions can always be split.
    """
    aliases = {key: f"_joined_{index}" for index, key in enumerate(keys)}
    conditions = [named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = reduce(and_, conditions if also is None else [*conditions, also])
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_candidates(
    df: DataFrame, keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose ``key`` may be in ``keys``, without shuffling ``df``.

    Uses a Bloom filter with at most 4 MB of bits, so there are no false negatives. The false positive
    rate is under 1% for a million keys and rises as the filter fills. Null keys match each other.
    """
    key_hash = xxhash64(named(key))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    word_index = pmod(key_hash, _FILTER_WORDS)
    cast_keys_df = keys.select(named(key).try_cast(df.schema[key].dataType).alias(key))
    bloom_filter_df = cast_keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
        .withColumn(flag_col, coalesce("_bits", lit(0)).bitwiseAND(mask) == mask)
        .drop("_word", "_bits")
    )


def filter_candidates(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prefilter rows with :func:`flag_candidates`. Follow with an exact match to remove false positives."""
    return (
        flag_candidates(df, keys, key, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    dimension_key: str | None = None,
    also: Column | None = None,
    skewed_like: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Left join the dimension's non-key columns onto the facts.

    Facts with a null or unmatched key get null attributes. Duplicate dimension keys duplicate the fact row.

    Spark broadcasts a dimension under the session's broadcast threshold and shuffles a larger one.
    To handle skew in a shuffle join, pass the facts' stored source table as ``skewed_like``.
    Its key column is scanned for hot keys, which are then salted across all tasks.
    If the hot keys are already known, pass them as ``hot`` instead.
    """
    keyed_dim_df = dim_df.withColumnRenamed(dimension_key or key, key).filter(
        named(key).isNotNull()
    )
    if skewed_like is not None and not is_broadcastable(keyed_dim_df):
        hot = collect_hot_keys(skewed_like, [key])[key]
    return (
        null_safe_join(fact_df, keyed_dim_df, [key], also=also)
        if hot is None
        else _salted_join(fact_df, keyed_dim_df, key, hot, also)
    )


def lookup_as_of(
    fact_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    snapshot_date_col: str,
    as_of_date: Column,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to its key's latest snapshot row on or before ``as_of_date``.

    ``snapshots_df`` must have one row per key and day. Each row is valid until the key's next one,
    so at most one row matches and the facts never need to be deduplicated afterwards.
    """
    valid_to = lead(snapshot_date_col).over(
        Window.partitionBy(key).orderBy(snapshot_date_col)
    )
    is_effective = (col(snapshot_date_col) <= as_of_date) & (
        col("_until").isNull() | (as_of_date < col("_until"))
    )
    return lookup(
        fact_df,
        snapshots_df.withColumn("_until", valid_to),
        key,
        also=is_effective,
        skewed_like=skewed_like,
    ).drop("_until")


@dataclass(frozen=True)
class JoinGrid:
    """A hypercube join of several large dimensions that shuffles the facts once, before attributes are added.

    Each foreign key is hashed into ``slices``, and each task handles one cell (a combination of slices).
    A fact belongs to one cell, and a dimension row is replicated to all cells of its slice. Facts with a
    null or ``hot`` key are distributed across all slices, so dimension rows with hot keys go to every cell.
    """

    slices: Mapping[str, int]
    hot: Mapping[str, list]

    @classmethod
    def fitting(
        cls,
        source_df: DataFrame,
        dimensions: Mapping[str, DataFrame],
        hot: Mapping[str, list],
    ) -> "JoinGrid | None":
        """Plan a grid, or return ``None`` if a slice exceeds task memory or sequential joins are cheaper."""
        dim_bytes = {key: estimated_bytes(dim_df) for key, dim_df in dimensions.items()}
        fact_bytes = estimated_bytes(source_df)
        max_slice_bytes = _BROADCASTS_PER_SLICE * broadcast_threshold(source_df)
        num_cores = source_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            num_cores,
            min(ceil(fact_bytes / _GRID_CELL_BYTES), shuffle_partitions(source_df)),
        )
        slices = dict.fromkeys(dim_bytes, 1)
        while prod(slices.values()) < num_tasks:
            slices[max(dim_bytes, key=lambda key: dim_bytes[key] // slices[key])] += 1
        slice_bytes = [dim_bytes[key] // slices[key] for key in dim_bytes]
        # Joining one dimension's attributes roughly doubles the width of the fact rows.
        is_cheaper = sum(slice_bytes) * prod(slices.values()) <= 2 * fact_bytes
        return (
            cls(slices, hot)
            if is_cheaper and max(slice_bytes) <= max_slice_bytes
            else None
        )

    def place(self, fact_df: DataFrame) -> DataFrame:
        """Assign each fact a ``_cell`` and repartition by it."""
        cell = lit(0)
        for key, num_slices in self.slices.items():
            salt = xxhash64(_content_hash(fact_df), lit(key))
            cell = cell * num_slices + pmod(
                when(self._is_hot(key), salt).otherwise(xxhash64(named(key))),
                num_slices,
            )
        return self._by_cell(fact_df.withColumn("_cell", cell.cast("int")))

    def lookup(self, fact_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
        """Join like :func:`lookup`, without reshuffling facts already partitioned by :meth:`place`."""
        shape = list(self.slices.values())
        axis = list(self.slices).index(key)
        stride = prod(shape[axis + 1 :])
        cells = range(prod(shape))
        cells_by_slice = [
            [cell for cell in cells if cell // stride % shape[axis] == index]
            for index in range(shape[axis])
        ]
        slice_cells = lit(cells_by_slice)[
            pmod(xxhash64(named(key)), shape[axis]).cast("int")
        ]
        target_cells = when(
            self._is_hot(key), sequence(lit(0), lit(cells[-1]))
        ).otherwise(slice_cells)
        replicated_df = self._by_cell(
            dim_df.filter(named(key).isNotNull()).withColumn(
                "_cell", explode(target_cells)
            )
        )
        aliases = {"_cell": "_joined_cell", key: "_joined_key"}
        conditions = [named(name) == col(alias) for name, alias in aliases.items()]
        joined_df = fact_df.join(
            replicated_df.withColumnsRenamed(aliases).hint("shuffle_hash"),
            conditions,
            "left",
        )
        return joined_df.drop(*aliases.values())

    def _is_hot(self, key: str) -> Column:
        return named(key).isNull() | named(key).isin(self.hot[key])

    def _by_cell(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(prod(self.slices.values()), col("_cell"))


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, hot: list, also: Column | None
) -> DataFrame:
    num_partitions = shuffle_partitions(fact_df)
    num_salts = when(
        named(key).isNull() | named(key).isin(hot),
        _SALTS_PER_PARTITION * num_partitions,
    ).otherwise(1)
    salted_df = fact_df.withColumn("_salt", pmod(_content_hash(fact_df), num_salts))
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    if estimated_bytes(dim_df) <= broadcast_threshold(dim_df) * num_partitions:
        # Each dimension partition fits in memory, so use a shuffle hash join to avoid sorting the facts.
        replicated_df = replicated_df.hint("shuffle_hash")
    return null_safe_join(salted_df, replicated_df, [key, "_salt"], also=also).drop(
        "_salt"
    )


def _content_hash(df: DataFrame) -> Column:
    """Hash the row's scalar columns. Unlike a random salt, this keeps partitioning stable across stage retries."""
    is_hashable = {
        f.name: isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
        for f in df.schema
    }
    return F.hash(*[quoted(name) for name in df.columns if is_hashable[name]])
