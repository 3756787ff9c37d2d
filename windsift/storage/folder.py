"""File system operations that Spark's readers and writers don't provide."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Each name takes three Py4J calls to fetch, so longer listings are fetched from the JVM as a single string.
_FEW_NAMES = 8


class Folder:
    """A folder on any Hadoop file system, resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't know Hadoop's default file system."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    @property
    def location(self) -> str:
        """The unescaped qualified path, for Spark's catalog, which resolves relative paths against its warehouse."""
        return self._fs.makeQualified(self._location).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """List the sorted entry names in this folder or a subfolder. Return an empty list if it doesn't exist."""
        location = self._hadoop_path(self._location, subfolder)
        if not self._fs.exists(location):
            return []
        entries = self._fs.listStatus(location)
        if len(entries) <= _FEW_NAMES:
            return sorted(entry.getPath().getName() for entry in entries)
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
        )
        return sorted(
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0")
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any. Unlike `names`, this fetches only one name from the JVM."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        matches = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._hadoop_path(self._location, name))

    def child(self, name: str) -> "Folder":
        """Return a handle to a subfolder or file, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._fs.isDirectory(self._location)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(
                self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file atomically. Fails if the destination exists."""
        self._rename(
            *(
                self._hadoop_path(self._location, relative_path)
                for relative_path in (name, new_name)
            )
        )

    def move_to(self, path: str) -> None:
        """Move the folder to another path on the same file system. Fails if the destination exists."""
        self._rename(self._location, self._fs.makeQualified(self._hadoop_path(path)))

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it already exists."""
        self._fs.create(self._hadoop_path(self._location, name), False).close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically. See `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write. Fails if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(self._location, temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(f"{target} was written by another run")


class ManagedFolder(Folder):
    """A folder with a generated, unique `name` under `parent`. Only managed folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class ScratchFolder(ManagedFolder):
    """A temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "windsift-")
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
