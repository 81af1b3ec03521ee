"""File operations used by jobs, for any Hadoop-compatible file system."""

import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tallybook.errors import LocationError

# File systems where rename is atomic and fails if the destination exists.
_EXCLUSIVE_RENAME_SCHEMES = {"hdfs", "webhdfs", "swebhdfs", "ofs", "o3fs"}
# Other remote file systems, such as object stores, need a single writer. Set this to confirm there is only one.
SINGLE_WRITER_SETTING = "spark.tallybook.singleWriter"
_PUBLISH_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self._conf = spark.conf

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path`` (absolute, with its scheme) so that paths can be compared."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def temporary_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named folder that is deleted when the application exits.

        Return its path and a cleanup callback that deletes it earlier.
        """
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        path = self._path(folder)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

        def cleanup() -> None:
            self._fs.delete(path, True)
            self._fs.cancelDeleteOnExit(path)

        return folder, cleanup

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a text file. Return False without changing ``path`` if it already exists."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        try:
            published = self._claim(temp_path, path)
        finally:
            self._fs.delete(self._path(temp_path), False)
        if not (published or self.exists(path)):
            raise LocationError(f"cannot write {path}")
        return published

    def _claim(self, temp_path: str, path: str) -> bool:
        scheme = self._fs.getUri().getScheme()
        if scheme == "file":
            # A local rename would overwrite an existing destination, whereas a hard link fails.
            try:
                os.link(
                    *(self._path(name).toUri().getPath() for name in (temp_path, path))
                )
            except FileExistsError:
                return False
            return True
        if (
            scheme not in _EXCLUSIVE_RENAME_SCHEMES
            and self._conf.get(SINGLE_WRITER_SETTING, "false") != "true"
        ):
            raise LocationError(
                f"{scheme} cannot keep two writers apart; see {SINGLE_WRITER_SETTING}"
            )
        with _PUBLISH_LOCK:
            return not self.exists(path) and self._fs.rename(
                self._path(temp_path), self._path(path)
            )
