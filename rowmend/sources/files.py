"""Basic file operations using the Hadoop FileSystem API, so that they work wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest one, such as late uploads.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(str(location))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._root, name)

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory into this directory as ``name``, which must not already exist."""
        self.create()
        if self.holds(name) or not self._files.rename(
            self._path_type(source), self._child(name)
        ):
            raise FileExistsError(f"could not move {source} to {self.location}/{name}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path.toString(), name)
