"""Directory operations on any file system that Spark can read: local, HDFS or an object store."""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory wrapper for operations the DataFrame API lacks: listing, moving and small text file I/O."""

    spark: SparkSession
    path: str

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        fs, dir_path = self._resolve(self.path)
        return fs.makeQualified(dir_path).toString()

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path.rstrip('/')}/{name}"

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory does not exist."""
        fs, dir_path = self._resolve(self.path)
        if not fs.exists(dir_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(dir_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def stamp(self) -> str:
        """Hash the paths, sizes and modification times of all files, recursively, for change detection."""
        fs, root = self._resolve(self.path)
        files, pending_dirs = [], [root]
        while pending_dirs:
            for status in fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    files.append(
                        (
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        fs, file_path = self._resolve(self.child(name))
        stream = fs.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self.child(f"_draft-{uuid.uuid4().hex}")
        fs, file_path = self._resolve(temp_path)
        stream = fs.create(file_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory into this directory. Raises ``FileExistsError`` if the target already exists."""
        fs, target = self._resolve(self.child(name))
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(self._resolve(source)[1], target):
            raise FileExistsError(f"Cannot move {source} to {self.child(name)}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively."""
        fs, entry_path = self._resolve(self.child(name))
        fs.delete(entry_path, True)

    def _resolve(self, path: str) -> tuple:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
