"""Distribute this library to the executors so their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from commitlake.sources.filesystem import write_bytes
from commitlake.sources.scratch import get_application_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped library source to all current and future executors, once per application.

    This is a no-op if the library was submitted as an archive, since executors already have it.
    """
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{get_application_dir(spark)}/{_PACKAGE_DIR.name}-source.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
