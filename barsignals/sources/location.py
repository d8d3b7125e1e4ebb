"""Basic file operations on any Hadoop-compatible file system (HDFS, object store, local)."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def path_of_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``Location.absolute``."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(uri))


class Location:
    """A path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def entry_count(self) -> int:
        """Return the number of entries in this directory, or 0 if it does not exist."""
        return len(self._listing())

    def entries(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._listing())

    def last_match(self) -> str | None:
        """Return the lexicographically last name matching this path as a glob, or ``None``."""
        matches = self.file_system.globStatus(self.hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not rename {self.absolute()} to {target.absolute()}.")

    def _listing(self):
        return self.file_system.listStatus(self.hadoop_path) if self.exists() else ()
