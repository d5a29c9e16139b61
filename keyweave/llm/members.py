"""Write-once multi-member gzip files with byte-range reads, on any filesystem that PyArrow supports."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from xxhash import xxh128

_GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 4


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member."""

    file: str
    offset: int
    length: int


def write_members(
    directory: str, suffix: str, payloads: Iterable[bytes]
) -> Iterator[MemberLocation]:
    """Write a new file with one gzip member per payload, and return the member locations.

    The file is written atomically and named after its content hash. A retried task therefore
    overwrites its earlier file with an identical one, and never changes data that an index references.
    """
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    hasher = xxh128()
    offsets = [0]
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for payload in payloads:
            compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            member = compressor.compress(payload) + compressor.flush()
            hasher.update(member)
            offsets.append(offsets[-1] + stream.write(member))
    file_name = hasher.hexdigest() + suffix
    filesystem.move(temp_path, f"{path}/{file_name}")
    return (
        MemberLocation(file_name, start, end - start)
        for start, end in zip(offsets, offsets[1:])
    )


class MemberReader(ExitStack):
    """Byte-range reader for the files in a directory. The most recent file stays open until the ``with`` block exits."""

    def __init__(self, directory: str):
        super().__init__()
        self._files, self._path = _resolve_filesystem(directory)
        self._name = self._file = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. A corrupt member fails checksum validation."""
        if file != self._name:
            self.close()
            self._name, self._file = file, self.enter_context(
                self._files.open_input_file(f"{self._path}/{file}")
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(directory.replace("s3a://", "s3://", 1), safe=":/@")
    )
