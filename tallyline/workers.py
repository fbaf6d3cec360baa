"""Makes the library importable in the executors' Python workers."""

from __future__ import annotations

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}.zip"
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to all current and future executors, unless it was provided via ``--py-files``."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for source_file in _PACKAGE.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(_PACKAGE.parent))
        sc.addPyFile(str(archive_path))
