"""WARC 1.1 record parsing, serialization and file I/O helpers."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote, urlsplit

from pyarrow import fs

VERSION = b"WARC/1.1"
NEWLINE = b"\r\n"
RECORD_END = NEWLINE * 2
COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Header:
    """A WARC record header: its raw bytes and its fields keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @classmethod
    def of(cls, fields: dict[str, object]) -> Self:
        """Build a header from ``fields``, omitting None values."""
        non_null_fields = {
            name: str(value) for name, value in fields.items() if value is not None
        }
        lines = [
            VERSION,
            *(f"{name}: {value}".encode() for name, value in non_null_fields.items()),
        ]
        return cls(
            NEWLINE.join(lines) + RECORD_END,
            {k.lower(): v for k, v in non_null_fields.items()},
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self | None:
        """Read the next header from a decompressed stream, or return None at EOF."""
        while (line := stream.readline(COPY_BUFFER_BYTES)) and not line.strip():
            pass
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record but found {line[:40]!r}")
        lines, fields, name = [line], {}, ""
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
            text = line.strip().decode(errors="replace")
            if line.startswith((b" ", b"\t")):
                fields[name] = f"{fields.get(name, '')} {text}"
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.lstrip(" \t")
        if not (line and fields.get("content-length", "").isdecimal()):
            raise ValueError("a WARC header is cut off or has no Content-Length")
        return cls(b"".join([*lines, line]), fields)

    def block(self, stream: BinaryIO) -> Iterator[bytes]:
        """Yield the content block that follows this header in bounded-size chunks."""
        remaining = int(self.fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, COPY_BUFFER_BYTES))):
                raise ValueError(f"a WARC record ends {remaining} bytes early")
            remaining -= len(chunk)
            yield chunk


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(path: str) -> BinaryIO:
    """Open a file on any Arrow-supported filesystem for reading within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file, then rename it, so a failed task never publishes partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=COPY_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, percent-encoding Spark's unescaped URIs as Arrow requires."""
    return fs.FileSystem.from_uri(
        quote(path, safe="/:@") if urlsplit(path).scheme else path
    )
