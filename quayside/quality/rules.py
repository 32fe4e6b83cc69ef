"""Validation rules. Null and NaN count as missing values; empty strings do not."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from quayside.functions.columns import is_missing, nan_to_null
from quayside.functions.patterns import matches_from_start

ERROR = "ERROR"
WARNING = "WARNING"

type Bound = int | float | Decimal | None


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """Base class for validation rules. Only a failed rule of severity ERROR halts a load."""

    severity: str = ERROR
    label: str | None = None

    @property
    def name(self) -> str:
        """The rule's label, or a default name derived from its type and column."""
        return self.label or self._default_name()

    @abstractmethod
    def finding(self) -> str:
        """Return the message that follows the failure count in a report."""

    @abstractmethod
    def _default_name(self) -> str: ...


class RowRule(Rule):
    """A rule that is evaluated on each row independently."""

    @abstractmethod
    def broken(self, df: DataFrame) -> Column:
        """Return a boolean column, never null, that is true for the rows of ``df`` that violate the rule."""


@dataclass(frozen=True)
class NotNull(RowRule):
    """Checks that a column has no missing values."""

    column: str

    def broken(self, df: DataFrame) -> Column:
        return is_missing(df, self.column)

    def finding(self) -> str:
        return f"null values found in '{self.column}'"

    def _default_name(self) -> str:
        return f"not_null_{self.column}"


@dataclass(frozen=True)
class InRange(RowRule):
    """Checks that values are within ``[low, high]``. Missing values pass; either bound is optional."""

    column: str
    low: Bound = None
    high: Bound = None

    def broken(self, df: DataFrame) -> Column:
        value = nan_to_null(df, self.column)
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))

    def finding(self) -> str:
        return f"values outside [{self.low}, {self.high}] in '{self.column}'"

    def _default_name(self) -> str:
        return f"range_{self.column}_{self.low}_{self.high}"


@dataclass(frozen=True)
class Matches(RowRule):
    """Checks that values, cast to string, match a Java regex anchored at the start. Missing values fail."""

    column: str
    pattern: str
    severity: str = field(default=WARNING, kw_only=True)

    def broken(self, df: DataFrame) -> Column:
        return ~coalesce(
            matches_from_start(
                nan_to_null(df, self.column).cast("string"), self.pattern
            ),
            lit(False),
        )

    def finding(self) -> str:
        return f"values in '{self.column}' don't match pattern '{self.pattern}'"

    def _default_name(self) -> str:
        return f"regex_{self.column}"


@dataclass(frozen=True, eq=False)
class Satisfies(RowRule):
    """Checks a condition given as a SQL expression or a Column. Rows where it is false or null fail."""

    title: str
    condition: Column | str

    def broken(self, df: DataFrame) -> Column:
        condition = (
            expr(self.condition) if isinstance(self.condition, str) else self.condition
        )
        return ~coalesce(condition, lit(False))

    def finding(self) -> str:
        return f"rows don't satisfy '{self.title}'"

    def _default_name(self) -> str:
        return self.title


@dataclass(frozen=True)
class Unique(Rule):
    """Checks uniqueness. Every occurrence of a value after the first fails, as does every missing value."""

    column: str

    def finding(self) -> str:
        return f"duplicate values found in '{self.column}'"

    def _default_name(self) -> str:
        return f"unique_{self.column}"


@dataclass(frozen=True)
class HasParent(Rule):
    """Checks that foreign keys exist in ``parent``, which may have duplicate keys. Missing values fail."""

    column: str
    parent: DataFrame
    parent_column: str | None = None

    def parent_keys(self, key_column: str, marker_column: str) -> DataFrame:
        """Return the parent's distinct keys as ``key_column``, with ``marker_column`` set to true."""
        keys = self.parent.select(
            nan_to_null(self.parent, self.parent_column or self.column).alias(
                key_column
            )
        )
        return keys.distinct().withColumn(marker_column, lit(True))

    def finding(self) -> str:
        return f"values in '{self.column}' not found in reference dataset"

    def _default_name(self) -> str:
        return f"referential_{self.column}"
