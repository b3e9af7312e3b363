"""Makes this package importable by the Python workers of a running application."""

from __future__ import annotations

import io
import zipfile
from contextlib import closing
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from watchfloor.sources.files import get_file_system
from watchfloor.sources.workspace import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package source to executors via shared scratch storage, unless ``--py-files`` already did."""
    sc = spark.sparkContext
    with _LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(f"/{_ARCHIVE_NAME}") for name in sc.listFiles
        ):
            return
        path = f"{create_scratch_dir(spark, 'package')}/{_ARCHIVE_NAME}"
        fs, hadoop_path = get_file_system(spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(_zip_package_source())
        sc.addPyFile(path)


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
