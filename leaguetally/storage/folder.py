"""File system access from executor tasks. Uses Arrow because Python workers cannot access the JVM."""

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs

TEMP_FILE_PREFIX = ".draft-"
CHUNK_BYTES = 1024 * 1024


class Folder:
    """Reads, lists and replaces files using paths relative to a base URI."""

    def __init__(self, uri: str) -> None:
        scheme, _, rest = uri.rstrip("/").partition(":")
        if scheme == "file":
            self.file_system = pafs.LocalFileSystem()
            self.base = "/" + rest.lstrip("/")
        else:
            self.file_system, self.base = pafs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}:{rest}"
            )

    def has(self, path: str) -> bool:
        """Return whether a file exists at the path."""
        return self.file_system.get_file_info(self._locate(path)).is_file

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random access reads."""
        return self.file_system.open_input_file(self._locate(path))

    def entries_in(self, path: str) -> list[pafs.FileInfo]:
        """List a directory's immediate children, excluding temporary files; empty if it does not exist."""
        entries = self.file_system.get_file_info(
            pafs.FileSelector(self._locate(path), allow_not_found=True)
        )
        return [
            entry
            for entry in entries
            if not entry.base_name.startswith(TEMP_FILE_PREFIX)
        ]

    def replace(
        self, path: str, chunks: Iterable[bytes], archive: str | None = None
    ) -> None:
        """Write a temporary file next to the target and move it into place once it is complete.

        If the content changes, the old file is first copied to ``archive``. Archives are never
        overwritten: if the path already holds different content, a numeric suffix is added.
        """
        temp_path = posixpath.join(
            posixpath.dirname(path), f"{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        )
        self.file_system.create_dir(posixpath.dirname(self._locate(path)))
        with self.file_system.open_output_stream(
            self._locate(temp_path), compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if archive and self.has(path) and not self._same(path, temp_path):
            stem, suffix = posixpath.splitext(archive)
            candidates = itertools.chain(
                [archive], (f"{stem}_{number}{suffix}" for number in itertools.count(2))
            )
            archive_path = next(
                name
                for name in candidates
                if not self.has(name) or self._same(name, path)
            )
            self.replace(archive_path, self._chunks(path))
        self.file_system.move(self._locate(temp_path), self._locate(path))

    def _locate(self, path: str) -> str:
        target = posixpath.normpath(f"{self.base}/{path}")
        if not f"{target}/".startswith(f"{self.base}/"):
            raise ValueError(f"{path!r} lies outside the storage folder")
        return target

    def _chunks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as file:
            yield from iter(partial(file.read, CHUNK_BYTES), b"")

    def _same(self, path_a: str, path_b: str) -> bool:
        return all(
            left == right
            for left, right in itertools.zip_longest(
                self._chunks(path_a), self._chunks(path_b)
            )
        )
