"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import tempfile
import uuid
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(value))


def read_json(spark: SparkSession, path: str) -> dict | list:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a fully written staging directory to ``target``, unless it already exists.

    If concurrent writers publish to the same target, all but one get a ``FileExistsError`` and
    keep their staging directory.
    """
    fs, destination = _resolve_hadoop_path(spark, target)
    source = _resolve_hadoop_path(spark, staged)[1]
    fs.mkdirs(destination.getParent())
    if not fs.exists(destination) and fs.rename(source, destination):
        # If a concurrent writer created the target after the check, Hadoop moved the source into it.
        nested_path = destination.suffix(f"/{source.getName()}")
        if not fs.exists(nested_path):
            return
        fs.rename(nested_path, source)
    error_type = FileExistsError if fs.exists(destination) else OSError
    raise error_type(f"could not publish {staged} as {target}")


def move_if_present(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory, unless it is missing or another process has already renamed it."""
    fs, source = _resolve_hadoop_path(spark, path)
    if fs.exists(source):
        with suppress(Py4JJavaError):
            fs.rename(source, _resolve_hadoop_path(spark, target)[1])
        if fs.exists(source):
            raise OSError(f"could not move {path} to {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickloom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return a job's output directory: ``chosen``, or a unique path under the shared directory."""
    return chosen or f"{get_shared_dir(spark)}/tickloom-{uuid.uuid4().hex}"
