"""Distribute this package to the Spark executors."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reelhouse.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the package once per SparkContext, so executors can import it without installing it.

    Does nothing if the package was imported from an archive, as it was then distributed at job submission.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        with ZipFile(buffer := io.BytesIO(), "w", ZIP_DEFLATED) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            create_scratch_folder(spark, "code")
            / f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.absolute_uri())
        _shipped_contexts.add(spark.sparkContext)
