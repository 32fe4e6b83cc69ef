"""Stage checkpointing, so that a restarted run skips completed stages."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from quayside.storage.files import Folder

log = logging.getLogger(__name__)


class StageLedger:
    """Tracks completion with one marker file per stage, written only after the stage's output is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def once(self, stage: str, action: Callable[[], Any]) -> Any:
        """Run ``action`` unless the stage has already finished, and return its stored JSON result."""
        success_marker = f"{stage}.finished"
        if self._folder.exists(success_marker):
            log.info("%s has finished before and is skipped", stage)
        else:
            log.info("%s starts", stage)
            try:
                result = action()
            except Exception as error:
                self._folder.write_json(
                    f"{stage}.failed", {"error": type(error).__name__}
                )
                raise
            self._folder.commit_json(success_marker, result)
        return self.result(stage)

    def result(self, stage: str) -> Any:
        """Return a stage's stored result, or raise ``RuntimeError`` if it has not finished."""
        if not self._folder.exists(f"{stage}.finished"):
            raise RuntimeError(f"the stage {stage} has not finished")
        return self._folder.read_json(f"{stage}.finished")

    def outcomes(self) -> dict[str, str]:
        """Return the status, ``finished`` or ``failed``, of every attempted stage."""
        return dict(name.rsplit(".", 1) for name in self._folder.names())
