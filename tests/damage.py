"""Temporarily corrupt files to verify that a job does not read them."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from postpulse.sources.table import Table


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the block, preserving their sizes and timestamps."""

    def overwrite(file: Path, content: bytes) -> None:
        file_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite(file, b"?" * len(content))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            overwrite(file, content)
