"""File operations using the Hadoop FileSystem API, to support any path that Spark can read."""

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="waymeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else generate_unique_path(get_shared_dir(spark))
    )


def generate_unique_path(parent: str) -> str:
    return f"{parent}/waymeter-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def create_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, target_dir: str, filename: str, text: str
) -> bool:
    """Atomically create a directory with one small file. Return False if another writer was first.

    A file rename can overwrite its target, but a directory rename cannot. A writer that loses the
    race has its temporary directory moved inside the winner's directory, and deletes it from there.
    """
    parent = target_dir.rpartition("/")[0]
    temp_name = f".{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/{temp_name}/{filename}"
    )
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{parent}/{temp_name}", target_dir)
    leftover_paths = [
        path
        for path in (f"{parent}/{temp_name}", f"{target_dir}/{temp_name}")
        if exists(spark, path)
    ]
    for path in leftover_paths:
        fs.delete(_get_filesystem_and_path(spark, path)[1], True)
    return not leftover_paths


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, unless the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if not (
        fs.exists(target_path)
        or fs.rename(source_path, target_path)
        or fs.exists(target_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
