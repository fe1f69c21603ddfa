"""Direct file I/O on shared storage from executor tasks, for formats that Spark has no writer for."""

import hashlib
import sys
import urllib.parse
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_NAME_BYTES = 255


class TaskFolder:
    """A directory accessed from an executor task. ``location`` is a Spark-style qualified path, including its scheme.

    In-progress files are written to ``staging``, which defaults to a sibling directory.
    """

    def __init__(self, location: str, staging: str | None = None):
        self._files, self._root = _resolve(location)
        self._staging = _resolve(staging)[1] if staging else f"{self._root}_in_progress"

    def create(self) -> None:
        self._files.create_dir(self._root)
        self._files.create_dir(self._staging)

    def holds(self, names: list[str]) -> list[bool]:
        return [
            info.is_file
            for info in self._files.get_file_info([self._path(name) for name in names])
        ]

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(self._path(name))

    def write(self, name: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Write a file to staging, move it into place once complete, and return its size and SHA-256.

        An existing file with identical content is left untouched.
        """
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        size, digest = 0, hashlib.sha256()
        output_stream = self._files.open_output_stream(staging_path, compression=None)
        try:
            with output_stream:
                for chunk in chunks:
                    size += output_stream.write(chunk)
                    digest.update(chunk)
        except Exception:
            self._files.delete_file(staging_path)
            raise
        if (
            self._files.get_file_info(self._path(name)).size == size
            and self._digest(name) == digest.digest()
        ):
            self._files.delete_file(staging_path)
        else:
            self._files.move(staging_path, self._path(name))
        return size, digest.hexdigest()

    def _digest(self, name: str) -> bytes:
        with self.open(name) as file:
            return hashlib.file_digest(file, "sha256").digest()

    def _path(self, name: str) -> str:
        """Return the path for a file name, hashing names that are invalid or would allow path traversal."""
        encoded = name.encode()
        if (
            name in ("", ".", "..")
            or b"/" in encoded
            or b"\0" in encoded
            or len(encoded) > _MAX_NAME_BYTES
        ):
            name = f"{hashlib.sha256(encoded).hexdigest()}.parquet"
        return f"{self._root}/{name}"


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, path = location.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{urllib.parse.quote(path, safe='/:@')}"
    )
