"""Binary file I/O on shared storage from within Spark tasks.

Each task attempt writes to unique file names and reports them in its output rows. Spark commits the
output of only one attempt, so a partial file left by a lost executor is never read.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem

# Byte ranges separated by at most this gap are coalesced into a single read request.
_MAX_GAP_BYTES = 16 * 2**10


def unique_file_name(stem: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def read_ranges(
    base_dir: str,
    file_names: Sequence[str],
    offsets: Sequence[int],
    lengths: Sequence[int],
) -> list[bytes]:
    """Read byte ranges from the given files, coalescing nearby ranges that are listed in file order."""
    contents = []
    for file_name, ranges in groupby(
        zip(file_names, offsets, lengths), key=lambda entry: entry[0]
    ):
        requests: list[list[tuple[int, int]]] = []
        for _, start, length in ranges:
            if not requests or not 0 <= start - requests[-1][-1][1] <= _MAX_GAP_BYTES:
                requests.append([])
            requests[-1].append((start, start + length))
        with open_file(f"{base_dir}/{file_name}") as file:
            for request in requests:
                base_offset = request[0][0]
                data = file.read_at(request[-1][1] - base_offset, base_offset)
                contents += [
                    data[start - base_offset : stop - base_offset]
                    for start, stop in request
                ]
    return contents


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
