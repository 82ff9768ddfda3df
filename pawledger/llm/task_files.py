"""Read and write binary files directly from Spark tasks, on shared storage accessible to PyArrow."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from pawledger.sources.files import HadoopFileSystem


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of an output folder, raising if it already exists so nothing is overwritten."""
    filesystem = HadoopFileSystem(spark, str(folder))
    if filesystem.exists(str(folder)):
        raise FileExistsError(f"{folder} exists already")
    return filesystem.absolute(str(folder))


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    filesystem, path = _resolve_filesystem(address)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", address)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", address))
