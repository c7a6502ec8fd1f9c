"""Find the WARC records in a file block, either uncompressed or stored as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

READ_AHEAD_BYTES = 16 * 1024
STREAM_BYTES = 1024 * 1024
HEADER_TERMINATOR = b"\r\n\r\n"

_PLAIN_MAGIC = re.compile(rb"WARC/1\.")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_FIELD_LINE = rb"(?:[\w-]++:|[ \t])[^\r\n]*+"
_HEADER = re.compile(rb"%b((?:%b\r\n)++)\r\n" % (_VERSION_LINE, _FIELD_LINE))
_PARTIAL_HEADER = re.compile(
    rb"%b(?:%b\r\n)*+(?:%b|[\w-]*+)\r?\Z" % (_VERSION_LINE, _FIELD_LINE, _FIELD_LINE)
)
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)


class WarcBlock:
    """Reader for the records that start in a byte range. Reads past the range only as needed to complete them."""

    def __init__(self, file: pa.NativeFile, path: str, start: int, end: int) -> None:
        self.file = file
        self.path = path
        self.start = start
        self.length = end - start
        self.compressed = path.endswith(".gz")
        self.data = file.read_at(self.length + READ_AHEAD_BYTES, start)
        while not self.compressed and self._ends_within_head():
            if not self._extend(2 * len(self.data) - self.length):
                break

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each candidate record's file offset and the offset where the next record would start."""
        for magic in (_GZIP_MAGIC if self.compressed else _PLAIN_MAGIC).finditer(
            self.data
        ):
            pos = magic.start()
            if pos >= self.length:
                return
            # Discard the output: archives nested in a payload are also candidates and may decompress to any size.
            if parsed := (
                self._inflate(pos, keep=False)
                if self.compressed
                else _parse_header_at(self.data, pos)
            ):
                yield self.start + pos, self.start + parsed[1]

    def records(self) -> Iterator[dict]:
        """Yield the block's records. The block must start at a verified record boundary."""
        pos = 0
        while pos < self.length:
            record, next_pos = (
                self._inflate(pos) if self.compressed else self._cut(pos)
            ) or (b"", pos)
            header, length = _parse_header_at(record, 0) or (None, None)
            if length != len(record) or not record.endswith(HEADER_TERMINATOR):
                raise ValueError(
                    f"{self.path} has no whole WARC record at byte {self.start + pos}"
                )
            fields = _fields(header[1])
            content = record[header.end() : -len(HEADER_TERMINATOR)]
            if fields.get("content-type", "").startswith("application/http"):
                content = content.partition(HEADER_TERMINATOR)[2]
            yield {
                "path": self.path,
                "offset": self.start + pos,
                "fields": fields,
                "payload": content,
            }
            pos = next_pos

    def _ends_within_head(self) -> bool:
        """Return whether the buffer ends in a valid partial header that starts within the block."""
        header = self.data.find(
            HEADER_TERMINATOR, self.length
        ) < 0 and _PARTIAL_HEADER.search(self.data)
        return bool(header) and header.start() < self.length

    def _cut(self, pos: int) -> tuple[bytes, int] | None:
        if (
            not (parsed := _parse_header_at(self.data, pos))
            or self.start + parsed[1] > self.file.size()
        ):
            return None
        self._extend(parsed[1])
        return self.data[pos : parsed[1]], parsed[1]

    def _inflate(self, pos: int, keep: bool = True) -> tuple[bytes, int] | None:
        """Decompress a gzip member and return its content (empty unless ``keep``) and end offset, or None if invalid."""
        decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
        parts = []
        try:
            for chunk in self._chunks_from(pos):
                part = decompressor.decompress(chunk)
                if keep:
                    parts.append(part)
                pos += len(chunk)
                if decompressor.eof:
                    break
        except zlib.error:
            return None
        return (
            (b"".join(parts), pos - len(decompressor.unused_data))
            if decompressor.eof
            else None
        )

    def _chunks_from(self, pos: int) -> Iterator[bytes]:
        """Yield the rest of the file in small chunks. Data past the buffer is streamed without being retained."""
        for chunk_start in range(pos, len(self.data), READ_AHEAD_BYTES):
            yield self.data[chunk_start : chunk_start + READ_AHEAD_BYTES]
        for offset in range(
            self.start + len(self.data), self.file.size(), STREAM_BYTES
        ):
            stream_buffer = self.file.read_at(STREAM_BYTES, offset)
            for chunk_start in range(0, len(stream_buffer), READ_AHEAD_BYTES):
                yield stream_buffer[chunk_start : chunk_start + READ_AHEAD_BYTES]

    def _extend(self, length: int) -> bool:
        """Extend the buffer to ``length`` bytes or to EOF, and return whether any bytes were added."""
        bytes_to_read = min(length, self.file.size() - self.start) - len(self.data)
        if bytes_to_read > 0:
            self.data += self.file.read_at(bytes_to_read, self.start + len(self.data))
        return bytes_to_read > 0


def _parse_header_at(data: bytes, offset: int) -> tuple[re.Match, int] | None:
    """Return the header match and the record's end offset, or None if there is no valid header at ``offset``."""
    header = _HEADER.match(data, offset)
    length_match = header and _CONTENT_LENGTH.search(header[0])
    return (
        (header, header.end() + int(length_match[1]) + len(HEADER_TERMINATOR))
        if length_match
        else None
    )


def _fields(header_lines: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_lines.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
