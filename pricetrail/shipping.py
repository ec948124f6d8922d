"""Distribute this package to the Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pricetrail.workspace import new_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = f"{_PACKAGE.name}.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not need to be installed on them.

    If the package was imported from an archive, ``--py-files`` has already distributed it and this is a no-op.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE.is_dir() or any(
            file_uri.endswith(f"/{_ARCHIVE}") for file_uri in sc.listFiles
        ):
            return
        archive_path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{new_folder(spark, 'code')}/{_ARCHIVE}"
        )
        stream = archive_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).create(archive_path, False)
        try:
            stream.write(_zip_sources())
        finally:
            stream.close()
        sc.addPyFile(archive_path.toUri().toString())


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_path in _PACKAGE.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(_PACKAGE.parent))
    return buffer.getvalue()
