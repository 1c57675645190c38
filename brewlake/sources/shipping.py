"""Distribute this library's code to the Python workers on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from brewlake.sources.scratch import ScratchFolder

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors as a zip file, so they do not need it installed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId not in _shipped_to:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for name, source in _iter_source_files(
                    resources.files("brewlake"), "brewlake"
                ):
                    archive.writestr(name, source)
            scratch_dir = ScratchFolder(spark)
            name = f"{scratch_dir.path.rpartition('/')[2]}.zip"
            scratch_dir.put(name, buffer.getvalue())
            sc.addPyFile(f"{scratch_dir.path}/{name}")
            _shipped_to.add(sc.applicationId)


def _iter_source_files(
    package_dir: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith((".py", ".sql")):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
