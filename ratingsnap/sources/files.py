"""Read and write small control files on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Bypass Hadoop's local checksum files: verification would fail on a file that a scheduler has truncated.
        self._texts = (
            self._files.getRaw()
            if self._files.getUri().getScheme() == "file"
            else self._files
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the entry names in ascending order, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        # A long-running stream leaves thousands of entries, so fetch them from the JVM as a single string.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def holds(self, name: str) -> bool:
        """Return whether an entry exists. ``name`` may be a nested relative path."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._texts.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def publish_text(self, name: str, text: str) -> None:
        """Create or replace a file with a single rename, so readers never see a partial write, even after a crash."""
        self._write(f"{name}.pending", text)
        temp_path = self._child(f"{name}.pending")
        target_path = self._child(name)
        if self._texts is not self._files:
            if not self._texts.rename(temp_path, target_path):
                raise OSError(f"cannot replace {name} in {self.uri}")
            return
        # On non-local file systems, only FileContext supports a rename that overwrites its target.
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        ).rename(temp_path, target_path, options)

    def append_line(self, name: str, line: str) -> None:
        """Append a line to a small file by rewriting it, since object stores do not support appends."""
        existing_text = self.read_text(name) if self.holds(name) else ""
        self.publish_text(name, f"{existing_text}{line}\n")

    def make_subfolder(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._files.mkdirs(self._child(name))

    def rename(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Rename an entry, optionally into another directory on the same file system. The target must not exist."""
        into = into or self
        if into.holds(new_name) or not self._files.rename(
            self._child(name), into._child(new_name)
        ):
            raise OSError(f"cannot rename {self.uri}/{name} to {into.uri}/{new_name}")

    def _write(self, name: str, text: str) -> None:
        stream = self._texts.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
