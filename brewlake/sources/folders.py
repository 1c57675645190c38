"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = _to_scala_seq(spark._jvm, df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._class("org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The normalized, fully qualified path, including the scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return sorted file and subdirectory names, or ``[]`` if the directory does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        # Fetch the listing from the JVM as a single string to avoid several Py4J calls per entry.
        statuses = self._files.listStatus(self._hadoop_path)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = _to_scala_seq(self._jvm, paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._hadoop_path)

    def mark(self, name: str) -> None:
        """Create a marker subdirectory called ``name`` if it does not already exist."""
        self._files.mkdirs(self._hadoop_path.suffix(f"/{name}"))

    def claim(self, owner_id: str) -> None:
        """Create the directory with ``owner_id`` as its ``holder``, unless it is already claimed.

        A single rename publishes the directory. If it already exists, the staging directory is
        moved inside it and the holder does not change.
        """
        staging_path = self._hadoop_path.getParent().suffix(f"/_{owner_id}")
        self._files.mkdirs(staging_path.suffix(f"/{owner_id}"))
        self._files.rename(staging_path, self._hadoop_path)

    def holder(self) -> str | None:
        """Return the owner ID from the first ``claim``, or None if the directory is unclaimed."""
        return next((name for name in self.names() if not name.startswith("_")), None)

    def delete_on_exit(self) -> None:
        """Register a directory created by this application for deletion when it exits."""
        self._files.deleteOnExit(self._hadoop_path)

    def put(self, name: str, content: bytes) -> None:
        """Write a small file to the directory, failing if the file already exists."""
        stream = self._files.create(self._hadoop_path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _class(self, name: str):
        return getattr(self._jvm, name)


def _to_scala_seq(jvm, array):
    return getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(array)
