"""History of daily validation results, compared against an accuracy target."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, year

from quayside.functions.dates import is_in_dates
from quayside.quality.rules import Rule
from quayside.quality.validation import validate
from quayside.storage.scratch import materialize_and_measure
from quayside.storage.versioned import VersionedTable

ACCURACY_TARGET = Fraction(99, 100)


class QualityHistory:
    """A table with one validation result per day and rule. ``day`` must name a date column without nulls."""

    def __init__(self, spark: SparkSession, path: str, day: str = "landed_on"):
        self.day = day
        self._table = VersionedTable(spark, path, year(day))

    def record(
        self, df: DataFrame, rules: Sequence[Rule], target: Fraction = ACCURACY_TARGET
    ) -> None:
        """Validate each day in ``df`` separately and overwrite all earlier results for those days."""
        total = col("total_count")
        below_target = (
            total - col("failed_count")
        ) * target.denominator < total * target.numerator
        results = validate(df, rules, [self.day]).withColumn(
            "below_target", below_target
        )
        results, days = materialize_and_measure(
            results, "daily-quality", collect_set(self.day)
        )
        years = {str(day.year) for day in days}
        if self._table.labels():
            results = results.unionByName(
                self._table.read(years).filter(~is_in_dates(col(self.day), days))
            )
        self._table.write(results, "validation", years)

    def read(self) -> DataFrame:
        """Return all stored results."""
        return self._table.read()
