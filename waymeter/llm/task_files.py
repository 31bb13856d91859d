"""Streaming file I/O from within Spark tasks, using PyArrow filesystems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from waymeter.sources import files


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create a new directory for task output and return its fully qualified path."""
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already.")
    files.create_dir(spark, output_dir)
    return files.qualify_path(spark, output_dir)


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


@contextmanager
def drafted(location: str) -> Iterator[tuple[str, BinaryIO]]:
    """Open a hidden temporary file unique to this task attempt, and yield its name and stream."""
    fs, path = resolve_filesystem(location)
    temp_name = f".{uuid.uuid4().hex}"
    with fs.open_output_stream(
        f"{path}/{temp_name}", None, buffer_size=2**20
    ) as stream:
        yield temp_name, stream


def commit_file(location: str, temp_name: str, final_name: str) -> None:
    """Rename a temporary file to its final name, unless an earlier attempt already committed it."""
    fs, path = resolve_filesystem(location)
    temp_info, final_info = fs.get_file_info(
        [f"{path}/{temp_name}", f"{path}/{final_name}"]
    )
    if temp_info.is_file or not final_info.is_file:
        fs.move(temp_info.path, final_info.path)
