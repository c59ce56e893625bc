"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def beside(self, name: str) -> Folder:
        """Return the directory ``<parent>/<name>/<basename>``, where this one is ``<parent>/<basename>``."""
        return Folder(
            self.spark,
            f"{self._path.getParent().toString() or '.'}/{name}/{self._path.getName()}",
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str, most: int | None = None) -> list[str]:
        """List the names of entries matching a glob pattern, limited to the first ``most`` if given."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [
            matches[index].getPath().getName() for index in range(len(matches))[:most]
        ]

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Do nothing if it already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)
            self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def list_input_files(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` without a Py4J call per file. URIs contain no newlines, so the delimiter is safe."""
    joined_uris = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return joined_uris.split("\n") if joined_uris else []


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return a file's decoded path and its modification time in epoch milliseconds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return status.getPath().toString(), status.getModificationTime()
