"""Distribution of the library to the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tonelake.storage.filesystem import FileSystem
from tonelake.storage.scratch import scratch_path

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors via shared storage, once per application.

    Skipped when running from a zip file, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = f"{scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        FileSystem(spark).create_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)
