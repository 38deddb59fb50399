"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from statline.sources.folders import Folder, new_folder_path


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and ship them to the executors, so no installation is needed."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source.read_bytes())
    folder = new_folder_path(spark, "package")
    name = f"{folder.rpartition('/')[2]}.zip"
    Folder(spark, folder).publish(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")


def _iter_source_files(
    folder: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
