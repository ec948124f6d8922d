"""List the members of a ZIP or ZIP64 file using range reads of its central directory."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record types as (signature, layout) pairs. Each layout unpacks only the fields needed here.
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xLLHHH8xL")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<40xQQ")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_END_OF_CENTRAL_DIRECTORY = b"PK\x05\x06", struct.Struct("<12xLLH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class ZipMember(NamedTuple):
    """A file in the archive, whose data begins at offset ``start`` and is compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the archive's members. Raise ``ValueError`` if it is truncated, encrypted or not a ZIP file."""
    size, offset = _locate_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, file_size, *lengths, header_pos = (
            _unpack_record(_DIRECTORY_ENTRY, directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        _, compressed_size, header_pos = _resolve_zip64_values(
            [file_size, compressed_size, header_pos],
            directory[extra_pos : extra_pos + lengths[1]],
        )
        # The local header repeats the name and has its own extra fields, so it must be read to find the data offset.
        local_lengths = _unpack_record(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER[1].size, header_pos)
        )
        yield ZipMember(
            name,
            method,
            header_pos + _LOCAL_HEADER[1].size + sum(local_lengths),
            compressed_size,
        )
        pos = name_pos + sum(lengths)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    signature, layout = _END_OF_CENTRAL_DIRECTORY
    tail_size = min(
        file.size(), _ZIP64_LOCATOR[1].size + layout.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail)
    # The signature may also appear in the archive comment. The real record's comment ends exactly at EOF.
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        comment_length = len(tail) - pos - layout.size
        if comment_length >= 0 and layout.unpack_from(tail, pos)[2] == comment_length:
            locator_pos = pos - _ZIP64_LOCATOR[1].size
            if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
                return _unpack_record(
                    _ZIP64_END,
                    file.read_at(
                        _ZIP64_END[1].size,
                        *_unpack_record(_ZIP64_LOCATOR, tail, locator_pos),
                    ),
                )
            return layout.unpack_from(tail, pos)[:2]
    raise ValueError("The file doesn't end with a ZIP directory.")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def _unpack_record(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError("The ZIP directory is damaged.")
    return layout.unpack_from(data, offset)
