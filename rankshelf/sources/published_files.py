"""Publish output as plain files for downstream systems. A rerun replaces the output without deleting any files.

Current files are stored directly in the output directory, prefixed with their version. Files from earlier runs are
moved to ``_superseded``, which Spark, Hadoop and Arrow ignore because of the leading underscore. The ``_SUCCESS``
marker exists only while the directory contains exactly one complete version.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from rankshelf.sources.filesystem import Storage
from rankshelf.sources.versioned import VERSION_NAME, CommitLog


def publish_files(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None], **metadata
) -> None:
    """Run ``write_fn`` on a hidden staging path and publish its files to ``folder``. Unrelated files are untouched."""
    log = CommitLog(spark, folder)
    storage = Storage(spark, folder)
    version = log.new_folder()
    staging_dir = log.path(f"_drafts/{version}")
    success_marker = log.path("_SUCCESS")
    write_fn(staging_dir)
    if storage.exists(success_marker):
        storage.rename(
            success_marker, log.path(f"_superseded/_SUCCESS-before-{version}")
        )
    for entry in storage.entries(staging_dir):
        storage.rename(entry.path, log.path(f"{version}-{entry.name}"))
    log.commit([version], **metadata)
    for entry in storage.entries(folder):
        if VERSION_NAME.match(entry.name) and not entry.name.startswith(version):
            storage.rename(entry.path, log.path(f"_superseded/{entry.name}"))
    storage.create(success_marker, "")
