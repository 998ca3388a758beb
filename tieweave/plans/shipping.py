"""Distribute the library to executors for tasks that run its NumPy code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tieweave
from tieweave.plans.scratch import get_application_folder

_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable by the executors' Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(tieweave.__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        archive_path = get_application_folder(spark) / "tieweave-modules.zip"
        archive_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(archive_path.uri())
        _shipped_applications.add(sc.applicationId)
