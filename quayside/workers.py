"""Make this package importable in the Python workers of every executor."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from quayside.storage.files import Folder
from quayside.storage.scratch import persistent_path

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per SparkContext.

    The archive is stored in the shared checkpoint directory, so executors added later can fetch it. If
    the package was itself imported from an archive, ``--py-files`` already shipped it and this is a no-op.
    """
    package = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder, _, name = f"{persistent_path(spark, package.name)}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(Folder(spark, folder).address(name))
    _contexts_with_package.add(spark.sparkContext)
