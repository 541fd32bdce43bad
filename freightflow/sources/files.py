"""Path operations on any file system that Spark can reach: local disk, HDFS or an object store.

There is deliberately no function that deletes a given path. The only folders that are ever removed
are the uniquely named ones that ``staging_folder`` and ``create_session_folder`` create themselves.
"""

import os
import re
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import islice
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, size, split, url_decode

from freightflow.errors import StorageError
from freightflow.session import (
    for_many_files,
    repartition_across_cores,
    add_package_to_worker_path,
)
from freightflow.sources.tables import literal_table

LISTED_AT_ONCE = 5_000
_LISTING_SCHEMA = "names array<string>, n_bytes bigint"

# Relative path components and size in bytes. The size is None for a folder.
FileEntry = tuple[list[str], int | None]


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _to_jvm_sequence(spark: SparkSession, java_array):
    """Convert a Java array to a Scala ``Seq`` inside the JVM, avoiding one Py4J call per element."""
    return (
        _get_jvm_class(spark, "scala.collection.mutable.ArraySeq")
        .make(java_array)
        .toSeq()
    )


def exists(spark: SparkSession, target: str) -> bool:
    """Return whether a file or folder exists at ``target``."""
    file_system, path = _get_fs_and_path(spark, target)
    return file_system.exists(path)


def mounted_path(spark: SparkSession, target: str) -> Path | None:
    """Return the local path of ``target`` on a mounted disk, or None if it is on another file system."""
    file_system, path = _get_fs_and_path(spark, target)
    uri = file_system.makeQualified(path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern. Use ``file_table`` for large listings."""
    file_system, path = _get_fs_and_path(spark, pattern)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    return (
        sorted(_to_jvm_sequence(spark, paths).mkString("\0").split("\0"))
        if paths
        else []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_single_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the folder's entry if it has exactly one, otherwise None."""
    file_system, path = _get_fs_and_path(spark, folder)
    entries = file_system.listStatus(path)
    return entries[0].getPath().toString() if len(entries) == 1 else None


def file_table(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-hidden files with their relative path components (``names``) and size (``n_bytes``).

    The result is a point-in-time snapshot. A large folder on a mounted disk is listed by the executors.
    Other file systems are only accessible through Spark's own listing, which runs on batches of subfolders.
    """
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.isDirectory(path):
        return literal_table(spark, _LISTING_SCHEMA)
    uri = file_system.makeQualified(path).toUri()
    return (
        _list_mounted(spark, uri.getPath())
        if uri.getScheme() == "file"
        else _list_remote(spark, folder)
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )


def _iter_batches(items: Iterator) -> Iterator[list]:
    return iter(lambda: list(islice(items, LISTED_AT_ONCE)), [])


def _list_mounted(spark: SparkSession, root: str) -> DataFrame:
    """List ``root`` by distributing its top-level entries across tasks. Small listings run on the driver."""
    if (
        len(first_batch := list(islice(_walk(root, [([], None)]), LISTED_AT_ONCE)))
        < LISTED_AT_ONCE
    ):
        return literal_table(spark, _LISTING_SCHEMA, first_batch)
    add_package_to_worker_path(spark)
    checkpoint_folder(spark)
    entries_df = literal_table(spark, _LISTING_SCHEMA, [([], None)]).mapInArrow(
        partial(_walk_batches, root, False), _LISTING_SCHEMA
    )
    return (
        repartition_across_cores(entries_df, "names")
        .mapInArrow(partial(_walk_batches, root, True), _LISTING_SCHEMA)
        .checkpoint()
    )


def _walk(
    root: str, entries: Iterable[FileEntry], recursive: bool = True
) -> Iterator[FileEntry]:
    """Yield file entries unchanged and expand folder entries into their non-hidden contents."""
    for path_parts, n_bytes in entries:
        if n_bytes is not None:
            yield path_parts, n_bytes
            continue
        with os.scandir(os.path.join(root, *path_parts)) as dir_entries:
            visible = (
                item
                for item in dir_entries
                if not _is_hidden(item.name) and (item.is_dir() or item.is_file())
            )
            children = (
                (
                    [*path_parts, item.name],
                    None if item.is_dir() else item.stat().st_size,
                )
                for item in visible
            )
            yield from _walk(root, children) if recursive else children


def _walk_batches(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for entry_batch in _iter_batches(_walk(root, entries, recursive)):
        names, sizes = zip(*entry_batch)
        yield pa.record_batch(
            {
                "names": pa.array(names, pa.list_(pa.string())),
                "n_bytes": pa.array(sizes, pa.int64()),
            }
        )


def _list_remote(spark: SparkSession, folder: str) -> DataFrame:
    """List ``folder`` in batches, writing each to Parquet so that only one batch is held in memory."""
    file_system, path = _get_fs_and_path(spark, folder)
    depth = file_system.makeQualified(path).depth()
    statuses = file_system.listStatusIterator(path)
    paths = (
        statuses.next().getPath().toString() for _ in iter(statuses.hasNext, False)
    )
    patterns = (
        escape_glob(child_path)
        for child_path in paths
        if not _is_hidden(base_name(child_path))
    )
    listing_folder = create_session_folder(spark, checkpoint_folder(spark))
    with for_many_files(spark):
        for batch in _iter_batches(patterns):
            _scan_sizes(spark, batch, depth).write.parquet(
                listing_folder, mode="append"
            )
    return spark.read.schema(_LISTING_SCHEMA).parquet(listing_folder)


def _scan_sizes(spark: SparkSession, patterns: list[str], depth: int) -> DataFrame:
    """List the files at or below ``patterns`` with their sizes, dropping the first ``depth`` path components."""
    scan_df = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    # The scan skips empty files, but inputFiles() includes them.
    input_files = _to_jvm_sequence(spark, scan_df._jdf.inputFiles())
    paths = spark._jsparkSession.createDataset(
        input_files, _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    ).toDF()
    sizes_df = scan_df.select("_metadata.file_path", "length")
    all_files_df = (
        DataFrame(paths, spark).selectExpr("value", "0L AS length").union(sizes_df)
    )
    uri_path = regexp_replace("value", "^[^/]*(//[^/]*)?/", "")
    path_parts = split(url_decode(replace(uri_path, lit("+"), lit("%2B"))), "/")
    relative_parts = F.slice(path_parts, depth + 1, size(path_parts))
    return all_files_df.groupBy(relative_parts.alias("names")).agg(
        F.max("length").alias("n_bytes")
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a folder in bytes, including subfolders."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rsplit("/", 1)[-1]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents, unless it exists."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def create_file(spark: SparkSession, target: str, text: str = "") -> None:
    """Create a small text file, failing if it exists."""
    file_system, path = _get_fs_and_path(spark, target)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def fail_if_exists(spark: SparkSession, target: str) -> None:
    """Raise ``StorageError`` if ``target`` already exists."""
    if exists(spark, target):
        raise StorageError(f"{target} exists and is never overwritten")


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a staged file or folder to its final path with a single rename."""
    fail_if_exists(spark, target)
    file_system, path = _get_fs_and_path(spark, target)
    if not file_system.rename(_get_fs_and_path(spark, staged)[1], path):
        raise StorageError(f"could not publish {staged} as {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden folder in ``parent`` for uncommitted output, and remove it on exit."""
    folder = f"{parent}/_staging-{uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder in ``parent`` that is removed when the Spark application ends."""
    folder = f"{parent}/freightflow-{uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def checkpoint_folder(spark: SparkSession) -> str:
    """Set up and return the shared ``spark.checkpoint.dir`` folder. The setting is optional only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = create_session_folder(spark, Path(tempfile.gettempdir()).as_uri())
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder
