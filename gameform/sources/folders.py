"""Directory operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    matches = _file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern))
    return sorted(match.getPath().toString() for match in matches or ())


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    return (
        _file_system(spark, path)
        .getContentSummary(_hadoop_path(spark, path))
        .getLength()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    _file_system(spark, path).createNewFile(_hadoop_path(spark, path))


class ManagedFolder:
    """A uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self._files = _file_system(spark, parent)
        self._name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self._name}"

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        touch(self._spark, f"{self.path}/{name}")

    def publish(self, target: str) -> bool:
        """Atomically rename the directory to `target`. Return False if `target` already exists."""
        if self._files.exists(self._at(target)):
            return False
        if not self._files.rename(self._at(self.path), self._at(target)):
            if self._files.exists(self._at(target)):
                return False
            raise OSError(f"cannot rename {self.path} to {target}")
        # If a concurrent writer just created the target, the rename moves this directory inside it.
        nested_path = f"{target}/{self._name}"
        if self._files.exists(self._at(nested_path)):
            self.path = nested_path
            return False
        return True

    def discard(self) -> None:
        """Delete the directory, unless it was published."""
        self._files.delete(self._at(self.path), True)

    def discard_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._files.mkdirs(self._at(self.path))
        self._files.deleteOnExit(self._at(self.path))

    def _at(self, path: str):
        return _hadoop_path(self._spark, path)
