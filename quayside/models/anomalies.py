"""Anomaly scoring for sales that pass rule-based validation.

A price inflated 100x can pass a range check while being far from the product's usual price.
Each sale is compared with its peer group's baseline using a robust z-score. Baselines use
medians and quartiles, so errors in the training data don't distort the model.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    hour,
    lit,
    log1p,
    minute,
    percentile_approx,
    signum,
    struct,
    to_date,
    when,
)

from quayside.operators.lookup import lookup
from quayside.session import run_concurrently
from quayside.sinks.parquet import write_parquet

_NORMAL_IQR = 1.349
_GLOBAL_PEER_GROUP = "all_sales"


class Signal(NamedTuple):
    """A metric and the peer groups to compare it with, most specific first.

    ``min_spread`` prevents small deviations from being flagged in low-variance groups.
    """

    name: str
    value: Column
    peers: tuple[str, ...]
    min_spread: float


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _signals() -> list[Signal]:
    days_until_recorded = datediff(
        coalesce(to_date("updated_at"), "landed_on"), to_date("transaction_date")
    )
    return [
        Signal(
            "amount",
            _signed_log(col("transaction_amount")),
            ("product_id", "category"),
            0.25,
        ),
        Signal(
            "quantity", _signed_log(col("quantity")), ("product_id", "category"), 0.4
        ),
        Signal(
            "spend", _signed_log(col("total_revenue")), ("customer_id", "region"), 1.0
        ),
        Signal(
            "hour",
            hour("transaction_date") + minute("transaction_date") / 60,
            ("customer_id", "region"),
            2.0,
        ),
        Signal("timing", days_until_recorded.cast("double"), (), 15.0),
    ]


class AnomalyModel:
    """Baselines per product, category, customer and region, stored at ``path``.

    Input sales must include ``category``, ``region``, ``total_revenue``, ``updated_at`` and ``landed_on``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._signals = _signals()
        self._peer_columns = list(
            dict.fromkeys(
                peer_col for signal in self._signals for peer_col in signal.peers
            )
        )

    def train(self, sales: DataFrame, min_peers: int = 8) -> None:
        """Fit and save the baselines. Groups with fewer than ``min_peers`` values get no baseline."""

        def fit_baselines(peer_col: str | None) -> None:
            signals = [
                signal
                for signal in self._signals
                if peer_col is None or peer_col in signal.peers
            ]
            grouped = (
                sales.groupBy()
                if peer_col is None
                else sales.dropna(subset=peer_col).groupBy(peer_col)
            )
            baselines = [
                _median_and_spread(signal, min_peers).alias(
                    f"{signal.name}_by_{peer_col or _GLOBAL_PEER_GROUP}"
                )
                for signal in signals
            ]
            write_parquet(
                grouped.agg(*baselines), f"{self.path}/{peer_col or _GLOBAL_PEER_GROUP}"
            )

        run_concurrently(
            self.spark,
            [
                partial(fit_baselines, peer_col)
                for peer_col in (*self._peer_columns, None)
            ],
        )

    def score(self, sales: DataFrame, threshold: float = 6.0) -> DataFrame:
        """Add a score per signal, their maximum as ``anomaly_score``, its ``main_signal`` and ``is_anomaly``."""
        global_baselines = self.spark.read.parquet(
            f"{self.path}/{_GLOBAL_PEER_GROUP}"
        ).first()
        joined, scores = sales, {}
        for peer_col in self._peer_columns:
            joined = lookup(
                joined,
                self.spark.read.parquet(f"{self.path}/{peer_col}"),
                peer_col,
                skewed_like=sales,
            )
        for signal in self._signals:
            fallback = lit(
                global_baselines[f"{signal.name}_by_{_GLOBAL_PEER_GROUP}"]
            ).cast("array<double>")
            baseline = coalesce(
                *[f"{signal.name}_by_{peer_col}" for peer_col in signal.peers], fallback
            )
            scores[signal.name] = F.round(
                coalesce(F.abs(signal.value - baseline[0]) / baseline[1], lit(0.0)), 3
            )
        scored = joined.select(
            *sales.columns,
            *[score.alias(f"{name}_score") for name, score in scores.items()],
        )
        score_structs = [
            struct(col(f"{name}_score").alias("score"), lit(name).alias("signal"))
            for name in scores
        ]
        highest = greatest(*score_structs)
        return scored.withColumns(
            {
                "anomaly_score": highest["score"],
                "main_signal": highest["signal"],
                "is_anomaly": highest["score"] > threshold,
            }
        )


def _median_and_spread(signal: Signal, min_peers: int) -> Column:
    """Return a signal's median and IQR-based spread as a two-element array."""
    quartiles = percentile_approx(signal.value, [0.25, 0.5, 0.75], 1000)
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(signal.min_spread)
    )
    return when(count(signal.value) >= min_peers, array(quartiles[1], spread))
