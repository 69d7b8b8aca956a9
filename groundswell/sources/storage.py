"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

# Subfolder where a merged table stores its applied input IDs.
LEDGER_FOLDER = "_applied"


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the visible files under ``path``, without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder within the same file system. ``new_path`` must not exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream accepts, converting a single file's path to a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.isFile(hadoop_path) else path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested, so that an output cannot overwrite an input."""
    folders = sorted(join_path(qualify_path(spark, path), "") for path in paths)
    for outer, inner in zip(folders, folders[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"{outer} and {inner} overlap; each table needs a place of its own"
            )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains anything other than complete or partial Spark output."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entry_count, spark_entry_count = (
        len(
            fs.globStatus(_get_filesystem_and_path(spark, join_path(path, pattern))[1])
            or []
        )
        for pattern in ("[^.]*", f"{{part-*,_SUCCESS,_temporary,{LEDGER_FOLDER}}}")
    )
    if fs.isFile(hadoop_path) or entry_count > spark_entry_count:
        raise ValueError(f"{path} is not an earlier output, so it will not be replaced")


def publish_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged file to its final path, atomically if the file system supports it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    (fs, target), source = _get_filesystem_and_path(spark, path), hadoop.Path(
        staging_path
    )
    if fs.isDirectory(target):
        raise IsADirectoryError(
            f"{path} is a folder, but a file is to be written there"
        )
    if fs.getUri().getScheme() == "file":
        # Leave Hadoop's checksum file behind, because other programs also read and overwrite this file.
        os.replace(
            *(
                fs.makeQualified(hadoop_path).toUri().getPath()
                for hadoop_path in (source, target)
            )
        )
    elif not fs.rename(source, target):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source, target, options)


class ManagedFolder:
    """A folder created by the current run. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._files, self._folder = _get_filesystem_and_path(spark, path)
        if self._files.exists(self._folder):
            raise FileExistsError(f"{path} was not made by this run")
        self._files.mkdirs(self._folder)

    def move(self, path: str) -> None:
        """Move the folder to ``path`` on the same file system."""
        rename(self._spark, self.path, path)
        self.path, self._folder = path, _get_filesystem_and_path(self._spark, path)[1]

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._folder)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
