"""Locating stored members inside ZIP archives by range reads alone."""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
#: The end record with the longest comment, and the ZIP64 locator before it.
TAIL_BYTES = 22 + 65535 + 20
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """An uncompressed member: where its bytes lie in the archive."""

    name: str
    offset: int
    size: int


def _directory(file) -> bytes:
    """The bytes of the central directory, found through the ZIP64 records where there are any."""
    total = file.size()
    start = max(0, total - TAIL_BYTES)
    tail = file.read_at(total - start, start)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP archive: no end record")
    size, offset = struct.unpack("<II", tail[at + 12 : at + 20])
    if tail[max(0, at - 20) : at].startswith(LOCATOR64):
        (end64,) = struct.unpack("<Q", tail[at - 12 : at - 4])
        record = file.read_at(56, end64)
        if not record.startswith(END64):
            raise ValueError("damaged ZIP archive: no ZIP64 end record where its locator points")
        size, offset = struct.unpack("<QQ", record[40:56])
    return file.read_at(size, offset)


def _wide_fields(extra: bytes, size: int, packed: int, offset: int) -> tuple[int, int, int]:
    """Sizes and offset, taken from the ZIP64 extra field where the short ones are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at : at + 4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4 : at + 4 + length // 8 * 8]))
            return tuple(next(wide) if short == FULL32 else short for short in (size, packed, offset))
        at += 4 + length
    return size, packed, offset


def stored_members(file) -> list[Member]:
    """Members of the ZIP archive ``file`` (random access), all of which must be stored uncompressed."""
    directory, at, found = _directory(file), 0, []
    while directory[at : at + 4] == ENTRY:
        (method,) = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, size, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (offset,) = struct.unpack("<I", directory[at + 42 : at + 46])
        text = directory[at + 46 : at + 46 + name].decode()
        size, packed, offset = _wide_fields(directory[at + 46 + name : at + 46 + name + extra], size, packed, offset)
        if method:
            raise ValueError(f"{text} is compressed; only stored members can be read by range")
        header = file.read_at(30, offset)
        if not header.startswith(LOCAL):
            raise ValueError(f"damaged ZIP archive: no member where {text} should start")
        found.append(Member(text, offset + 30 + sum(struct.unpack("<HH", header[26:30])), size))
        at += 46 + name + extra + comment
    return found
