"""Storage shared by all executors, and file utilities for any Hadoop-compatible file system."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pixelmill.session import is_local, use_small_batches

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROW_GROUP_BYTES = 32 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that lasts as long as the process.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="pixelmill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/pixelmill-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique shared path for intermediate files and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders that this run named and created."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    filesystem.delete(path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that executor loss cannot change its contents."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return frame.checkpoint()


def observe_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named aggregates when the DataFrame is written or materialized."""
    observation = Observation()
    return (
        frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregates in the same pass."""
    frame, observation = observe_metrics(frame, **aggregates)
    return materialize(frame), observation.get


def wide_row_options(row_bytes: int | None) -> dict[str, int | str]:
    """Return Parquet options that bound the decoded row group size for rows of about ``row_bytes``.

    Images compress so well that a row group of the default on-disk size would not fit in a
    reader's memory.
    """
    if not row_bytes:
        return {}
    return {
        "compression": "zstd",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": max(1, ROW_GROUP_BYTES // row_bytes),
        "parquet.page.size.row.check.min": 1,
    }


@contextmanager
def snapshot(frame: DataFrame, row_bytes: int | None = None) -> Iterator[DataFrame]:
    """Yield a compressed Parquet copy that is deleted on exit: a columnar :func:`materialize` for wide rows."""
    spark = frame.sparkSession
    with scratch_folder(spark, "snapshot") as folder, use_small_batches(spark):
        frame.write.options(**wide_row_options(row_bytes)).parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme that Spark would use."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def require_disjoint_paths(
    spark: SparkSession, sources: Iterable[str], output: str | None
) -> None:
    """Raise ``ValueError`` if the output path equals, is inside, or contains a source path."""
    for source in sources if output else ():
        source_prefix, output_prefix = (
            qualify_path(spark, path).rstrip("/") + "/" for path in (source, output)
        )
        if source_prefix.startswith(output_prefix) or output_prefix.startswith(
            source_prefix
        ):
            raise ValueError(f"the output {output} overlaps the source {source}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def iter_hidden_entries(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the folders and non-empty files, at or below a path, that Spark skips for their ``_`` or ``.`` prefix."""
    filesystem, path = _get_hadoop_fs_and_path(spark, pattern)
    matches = (
        filesystem.globStatus(path) if path.getName().startswith(("_", ".")) else []
    )
    while filesystem.globStatus(path):
        yield from (
            entry.getPath().toString()
            for entry in matches or ()
            if entry.isDirectory() or entry.getLen()
        )
        matches, path = filesystem.globStatus(path.suffix("/[_.]*")), path.suffix("/*")


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing, so that reading it returns no rows instead of failing."""
    filesystem, path = _get_hadoop_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    return folder


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.attempt")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write((json.dumps(value) + "\n").encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str):
    """Read a small JSON file."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def arrow_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark path. Unlike Hadoop's, they can be used in Python tasks."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    authority, _, relative_path = location.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{relative_path}"


def write_file_atomically(filesystem: fs.FileSystem, path: str, *chunks) -> None:
    """Write ``chunks`` to one file atomically from a task, so readers and retries never see a partial file."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.attempt"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, path)
