"""Read and write small metadata files on any file system that Spark can write to."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_of(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def create(self, temporary: bool = False) -> None:
        """Create the directory. A temporary directory must not exist yet and is deleted on application exit."""
        if temporary and self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        if temporary:
            self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory now. Only allowed for temporary directories created by this application."""
        if not self._files.cancelDeleteOnExit(self._location):
            raise PermissionError(
                f"{self.path} is not a temporary folder of this application"
            )
        self._files.delete(self._location, True)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._path_of(self._location, pattern)) or []
        return [status.getPath().getName() for status in matches]

    def has(self, name: str) -> bool:
        """Check whether an entry exists without listing the directory."""
        return self._files.exists(self._path_of(self._location, name))

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path_of(self._location, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._path_of(self._location, name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path_of(self._location, f"draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_of(self._location, name)):
            raise OSError(f"could not create {name} in {self.path}")
