"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import copy
import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Glob patterns for job output: part files, their checksums, markers and staging directories.
_PART_FILE_GLOB = "part-[0-9]*-????????-????-????-????-????????????*"
_MARKERS = "_SUCCESS,._SUCCESS.crc,_BATCH_[0-9]*"
_JOB_OUTPUT_GLOB = f"{{{_PART_FILE_GLOB},.{_PART_FILE_GLOB}.crc,{_MARKERS},_temporary,.spark-staging-*}}"


class UnexpectedFilesError(FileExistsError):
    """Raised when an output path contains files that were not written by a previous job."""


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def uri(self) -> str:
        """The fully qualified URI, with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that tasks use to access this path through Arrow's file systems."""
        return re.sub(r"\As3[an]:", "s3:", self.uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def is_finished(self) -> bool:
        """Return whether this is a file, or a directory whose first write was fully committed."""
        if self.is_file() or (self / "_SUCCESS").exists():
            return True
        return bool(self._matches("*")) and not (self / "_temporary").exists()

    def glob(self, pattern: str) -> list["Location"]:
        """List the paths under this directory that match a glob pattern."""
        return [self._at(status.getPath()) for status in self._matches(pattern)]

    def check_replaceable(self) -> None:
        """Raise unless this is absent or only job output, since overwriting deletes everything."""
        if self.is_file() or self._holds_foreign_files():
            raise UnexpectedFilesError(
                f"Not replacing {self}: it holds files that no job wrote."
            )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.create(self._path, True).close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small marker file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str | None:
        """Return the contents of a small marker file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete recursively. Use only on a temporary directory that the caller just created."""
        self._files.delete(self._path, True)

    def _holds_foreign_files(self) -> bool:
        prefix = ""
        while num_entries := len(self._matches(f"{prefix}*")):
            num_partitions = sum(
                status.isDirectory() for status in self._matches(f"{prefix}*=*")
            )
            if num_entries > num_partitions + len(
                self._matches(prefix + _JOB_OUTPUT_GLOB)
            ):
                return True
            prefix += "*=*/"
        return False

    def _at(self, path: JavaObject) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus((self / pattern)._path) or ()


def list_partition_dates(df: DataFrame, column: str) -> list[str]:
    """Return sorted ``column=`` partition dates from ``df``'s input paths without opening files."""
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of one per path.
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    paths = string_utils.arrayToString(df._jdf.inputFiles())
    return sorted(set(re.findall(rf"/{column}=(\d{{4}}-\d\d-\d\d)/", paths)))
