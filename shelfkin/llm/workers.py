"""Distribution of the library to Python workers, regardless of where the driver imported it from."""

from functools import cache
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import shelfkin

_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the source to the executors once per application. Skipped for an archive, which they already have."""
    with _distribution_lock:
        _upload_source_archive(spark.sparkContext)


@cache
def _upload_source_archive(context: SparkContext) -> None:
    package_dir = Path(shelfkin.__file__).parent
    if package_dir.is_dir():
        archive_path = Path(context._temp_dir) / "shelfkin-source.zip"
        with ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))
