"""File system helpers for individual files, such as markers and messages.

Driver-side access uses the same Hadoop file systems and credentials as Spark's own reads. Only executor tasks, which
cannot call into the JVM, use Arrow file systems.
"""

import json
import re
import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

_arrow_filesystem_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at a path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names directly under a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Write a small file to a hidden temporary path and then rename it, so readers never see a partial write."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")


def rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists or the rename fails."""
    filesystem, target = _resolve_hadoop_path(spark, target_path)
    if filesystem.exists(target) or not filesystem.rename(
        _resolve_hadoop_path(spark, source_path)[1], target
    ):
        raise FileExistsError(target_path)


def resolve_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system, cached per bucket or cluster, and the path within it."""
    scheme, authority, path = re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    root = f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    if root not in _arrow_filesystem_cache:
        _arrow_filesystem_cache[root] = pyarrow.fs.FileSystem.from_uri(root)
    filesystem, prefix = _arrow_filesystem_cache[root]
    return filesystem, prefix.rstrip("/") + path


def is_arrow_accessible(uri: str) -> bool:
    """Return whether Arrow supports the URI's scheme and has the credentials to access it."""
    try:
        filesystem, path = resolve_arrow_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, pyarrow.ArrowException):
        return False
    return True


class Journal:
    """A durable, append-only log of small JSON records. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, record: dict) -> None:
        """Append a record to the log."""
        names = list_names(self.spark, self.folder)
        sequence_number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        write_text_atomically(
            self.spark, self.folder, f"{sequence_number:010d}.json", json.dumps(record)
        )

    def records(self) -> list[dict]:
        """Return all records, oldest first."""
        return [self._load(name) for name in list_names(self.spark, self.folder)]

    def last(self) -> dict | None:
        """Return the latest record, or ``None`` if the log is empty."""
        names = list_names(self.spark, self.folder)
        return self._load(names[-1]) if names else None

    def _load(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.folder}/{name}"))


class TableLocation:
    """A pointer to a table's current data folder: initially its root, then a hidden subfolder after each rewrite."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._moves = Journal(spark, f"{root}/_moves")

    def current(self) -> str:
        """Return the current folder for reads and appends."""
        last_move = self._moves.last()
        return self.root + last_move["folder"] if last_move else self.root

    def fresh(self) -> str:
        """Return a unique folder path for the next rewrite."""
        return f"{self.root}/_rewrites/{uuid.uuid4().hex}"

    def move_to(self, folder: str) -> None:
        """Point the table at a new folder. The old files are retained for in-flight reads."""
        self._moves.append({"folder": folder.removeprefix(self.root)})


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
