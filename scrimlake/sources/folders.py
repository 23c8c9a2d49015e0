"""Folder metadata operations for any file system accessible from the cluster."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, as it appears in the file paths Spark reports."""
        return (
            self._files.makeQualified(self._hadoop_path(self.root))
            .toString()
            .rstrip("/")
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._at(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._files.listStatus(self._at(name))
        return sorted(
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        )

    def data_files(self, name: str) -> list[str]:
        """List a folder's data files non-recursively, skipping the hidden and metadata files Spark ignores."""
        file_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )
        return sorted(
            f"{name}/{file}" for file in file_names if not file.startswith(("_", "."))
        )

    def modified_at(self, name: str) -> int:
        """Return the mtime in epoch milliseconds, or 0 for folders, whose mtime is unreliable on some object stores."""
        status = self._files.getFileStatus(self._at(name))
        return 0 if status.isDirectory() else status.getModificationTime()

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._files.rename(temp_path, self._at(name)):
            return True
        if not self.exists(name):
            raise OSError(f"could not create {self.path(name)}")
        return False

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return self.path(name)

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
