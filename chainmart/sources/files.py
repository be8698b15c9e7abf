"""Small-file I/O through the Hadoop FileSystem API, so any path that Spark can read is supported."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for. It doesn't have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> Folder:
        subfolder = copy.copy(self)
        subfolder.path = f"{self.path}/{name}"
        return subfolder

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def contains(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """List the names of this directory's immediate children in sorted order."""
        if not self.contains("."):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate("."))
        )

    def is_file(self, name: str) -> bool:
        return self._files.getFileStatus(self._locate(name)).isFile()

    def describe(self, name: str) -> str:
        """Fingerprint a file, or all data files under a subdirectory, by path, size and modification time."""
        status = self._files.getFileStatus(self._locate(name))
        if status.isFile():
            return f"{self.path}/{name}: {status.getLen()} bytes, written at {status.getModificationTime()}"
        files_df = self._spark.read.load(
            f"{self.path}/{name}", "binaryFile", recursiveFileLookup=True
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{self.path}/{name}: {count} files with digest {digest}"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(temp_path, self._locate(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")

    def remove(self) -> None:
        """Delete this directory recursively. Use only for scratch directories created by this application."""
        self._files.delete(self._path_class(self.path), True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only for scratch directories created by this application."""
        self._files.deleteOnExit(self._path_class(self.path))
