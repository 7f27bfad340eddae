"""Binary file I/O from within Spark tasks, on any filesystem that PyArrow supports."""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a seekable file. The URI must include a scheme and be unescaped, as Spark prints it."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


class AtomicOutputFile:
    """A file written under a hidden temporary name, so that a failed task never exposes partial output to readers."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = _locate(folder_uri)
        self._system.create_dir(self._folder)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._path, compression=None, buffer_size=2**20
        )
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append to the file."""
        self.size += self._stream.write(data)

    def publish(self, name: str) -> None:
        """Close the file and rename it to its final name."""
        self._stream.close()
        self._system.move(self._path, f"{self._folder}/{name}")


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
