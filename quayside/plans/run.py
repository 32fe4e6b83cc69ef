"""The context of a job run: Spark session, storage root, environment and timestamp."""

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession

from quayside.functions.dates import to_naive_utc, utc_now
from quayside.sinks.landing import LandingZone

ENVIRONMENTS = ("dev", "staging", "prod")


@dataclass(frozen=True)
class RunContext:
    """Settings for one run. Jobs store data under ``ROOT/ENVIRONMENT`` and share ``time`` as the run timestamp."""

    spark: SparkSession
    root: str
    environment: str = "dev"
    time: datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {', '.join(ENVIRONMENTS)}, not '{self.environment}'"
            )

    @property
    def day(self) -> date:
        """The UTC date of the run."""
        return to_naive_utc(self.time).date()

    @property
    def stamp(self) -> str:
        """The run timestamp, formatted for use in directory names."""
        return to_naive_utc(self.time).strftime("%Y%m%dT%H%M%S")

    @property
    def landing(self) -> LandingZone:
        """The environment's landing zone."""
        return LandingZone(self.spark, self.path())

    def path(self, *parts: str) -> str:
        """Build a path under the environment's directory."""
        return "/".join([self.root.rstrip("/"), self.environment, *parts])
