"""File system operations missing from the DataFrame API, for any file system Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a directory or file exists at the path."""
        return self._file_system.exists(self._hadoop_path)

    def make(self) -> None:
        """Create an empty directory. Creation is atomic, so it can serve as a marker."""
        self._file_system.mkdirs(self._hadoop_path)

    def has_data(self) -> bool:
        """Return whether the directory exists and has entries besides markers and temp files."""
        return self.size() > 0

    def size(self) -> int:
        """Count the files and subdirectories, excluding Spark's markers and temp files."""
        return len(self._matching("[^_.]*"))

    def partition_values(self, column: str, marker: str | None = None) -> list[str]:
        """List the values of ``column=value`` partitions, optionally only those with ``marker``."""
        pattern = f"{column}=*/{marker}" if marker else f"{column}=*"
        paths = [status.getPath() for status in self._matching(pattern)]
        folders = [path.getParent() for path in paths] if marker else paths
        return [folder.getName().partition("=")[2] for folder in folders]

    def _matching(self, pattern: str) -> list:
        return (
            self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        )


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``. Only this folder type can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, unique_path(parent, label))
        self.make()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)


def unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
