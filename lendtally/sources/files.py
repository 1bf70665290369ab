"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """List the names of direct children. Paths are joined in the JVM to fetch them in one Py4J call."""
        if not self._fs.exists(self._root):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._root)
        )
        if not len(paths):
            return []
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(
            f",{paths[0].getParent().toString().rstrip('/')}/"
        )[1:]

    def holds_file(self, name: str) -> bool:
        return self._fs.isFile(self._new_path(self.child(name)))

    def create_marker(self, name: str) -> None:
        """Create an empty marker file. Fails if the path already exists."""
        self._fs.create(self._new_path(self.child(name)), False).close()

    def fill_if_empty(self, name: str, text: str) -> None:
        """Write UTF-8 text to an existing file only if it is empty."""
        path = self._new_path(self.child(name))
        if self._fs.getFileStatus(path).getLen() == 0:
            with closing(self._fs.create(path, True)) as stream:
                stream.write(text.encode("utf-8"))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._new_path(self.child(name)))) as stream:
            return stream.readAllBytes().decode("utf-8")

    def publish_text(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it over the target, so that readers never see a partial write."""
        temp_path, path = (
            self._new_path(self.child(filename))
            for filename in (f"_{name}.{uuid4().hex}", name)
        )
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if not self._fs.rename(temp_path, path):
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context_cls.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            ).rename(temp_path, path, options)
