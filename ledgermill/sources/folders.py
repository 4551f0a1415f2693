"""Basic file operations on any file system that Spark can write to."""

import posixpath

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system usable in tasks, and the path within it."""
    uri = (
        path.replace("s3a://", "s3://", 1) if ":/" in path else posixpath.abspath(path)
    )
    return fs.FileSystem.from_uri(uri)


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks need for ``resolve_task_file_system``."""
        return self._files.makeQualified(self._at()).toUri().toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``; empty if it does not exist."""
        if not self.holds(subdir):
            return []
        entries = self._files.listStatus(self._at(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, subdir: str = "") -> None:
        """Create this directory or a subdirectory."""
        self._files.mkdirs(self._at(subdir))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file atomically, so readers never see partial content."""
        temp_name = f"{name}.draft"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory. Both paths are relative to this directory."""
        if not self._files.rename(self._at(src), self._at(dst)):
            raise OSError(f"Could not rename {src} to {dst} in {self.path}")

    def _at(self, name: str = ""):
        return self._new_path(f"{self.path}/{name}")
