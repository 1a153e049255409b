"""Small-file I/O and directory listings through the Hadoop file system that Spark resolves for a path."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(str(path))
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def with_arrow(self) -> tuple[fs.FileSystem, str] | None:
        """Return the folder's Arrow file system and path, or ``None`` if Arrow lacks the connector or credentials."""
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        try:
            filesystem, root = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", self.uri)
            )
            return (
                (filesystem, root)
                if filesystem.get_file_info(root).type == fs.FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._system.isDirectory(self._root) and self._system.exists(
            self._child(name)
        )

    def count_entries(self, subfolder: str) -> int:
        """Return the number of entries in a subfolder, or 0 if it does not exist."""
        return (
            len(self._system.listStatus(self._child(subfolder)))
            if self.holds(subfolder)
            else 0
        )

    def files_matching(self, pattern: str) -> Iterator[tuple[str, int]]:
        """Yield the relative path and size of each file matching a glob pattern."""
        depth = pattern.count("/") + 1
        for status in self._system.globStatus(self._child(pattern)) or ():
            if status.isFile():
                yield "/".join(
                    status.getPath().toString().split("/")[-depth:]
                ), status.getLen()

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._root)
            if status.isDirectory()
        )

    def size_of(self, subfolder: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._system.getContentSummary(self._child(subfolder)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically."""
        target = self._child(name)
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        self._system.mkdirs(target.getParent())
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, target):
            raise FileExistsError(
                f"Another writer has already published {target.toString()}"
            )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, overwriting the destination if it exists."""
        source = self._child(name)
        target = self._child(new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(self._system.getConf()).rename(
                source, target, rename_options
            )

    def copy(self, name: str, target_folder: "HadoopFolder", new_name: str) -> None:
        """Copy a file to ``target_folder``, which may be this folder."""
        source = (self._system, self._child(name))
        target = (target_folder._system, target_folder._child(new_name))
        self._hadoop.FileUtil.copy(*source, *target, False, self._system.getConf())

    def discard(self, name: str) -> None:
        """Recursively delete a subfolder. Intended only for subfolders the caller has just written."""
        self._system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)
