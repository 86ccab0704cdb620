"""Send the library to the executors, so that its functions run there without an installation."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import cleanframe

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Let Spark copy the package to every executor, once per application."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = Path(cleanframe.__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='cleanframe-')}/cleanframe", "zip",
                                  package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
