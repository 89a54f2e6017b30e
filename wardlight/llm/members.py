"""Multi-member gzip files, written by tasks and read back one member at a time by byte range."""

from __future__ import annotations

import uuid
import zlib

import xxhash
from pyarrow import fs
from pyspark.sql import SparkSession

_GZIP_WBITS = 31


def resolve_folder_uri(spark: SparkSession, path: str) -> str:
    """Return a folder's fully qualified URI, so tasks resolve it the same way as Spark's readers."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


class GzipMemberWriter:
    """Writes gzip members to a temporary file and renames it on completion.

    The final name is a content hash, so a retried task never corrupts a file reported by another
    attempt. An interrupted task leaves behind a file with the ``.open`` suffix.
    """

    def __init__(self, folder_uri: str, compression_level: int):
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._files.create_dir(self._folder)
        self._unfinished = f"{self._folder}/{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._unfinished, None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_128()
        self._level = compression_level
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append ``data`` as a gzip member and return its byte offset and compressed length."""
        member = zlib.compress(data, self._level, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, suffix: str) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        filename = self._digest.hexdigest() + suffix
        self._files.move(self._unfinished, f"{self._folder}/{filename}")
        return filename


class GzipMemberReader:
    """Reads gzip members from files in a folder, keeping the most recently used file open."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._name = self._file = None

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress the member at the given byte range."""
        if filename != self._name:
            self.close()
            self._name, self._file = filename, self._files.open_input_file(
                f"{self._folder}/{filename}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        """Close the open file, if any."""
        if self._file:
            self._file.close()
