"""Distribute this package to the executors, where the corpus operators run Python code."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import rankshelf
from rankshelf.sources.filesystem import Storage
from rankshelf.sources.scratch import new_scratch_path


@cache
def ship_library(context: SparkContext) -> None:
    """Zip the package and register it with ``addPyFile`` so that every task can import it.

    Runs once per application, and does nothing if the package was already loaded from an archive.
    """
    package_dir = Path(rankshelf.__file__).parent
    spark = SparkSession.active()
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    Storage(spark, zip_path).create(zip_path, buffer.getvalue())
    context.addPyFile(zip_path)
