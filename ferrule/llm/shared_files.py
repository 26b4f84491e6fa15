"""Files below a shared folder, written and read by tasks.

Paths are those that Spark takes, with or without a scheme.
"""

from __future__ import annotations

import io
import json
import mmap
import shutil
import tempfile
import uuid
from math import prod
from typing import BinaryIO

import numpy as np
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def fresh_name(prefix: str) -> str:
    """A file name that no other attempt of a task uses; lost attempts leave files that nothing refers to."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    system, at = locate(path)
    content = io.BytesIO()
    np.savez(content, **arrays)
    with system.open_output_stream(at) as out:
        out.write(content.getbuffer())


def load_arrays(path: str) -> dict[str, np.ndarray]:
    system, at = locate(path)
    with system.open_input_file(at) as source:
        with np.load(io.BytesIO(source.read())) as found:
            return dict(found)


def save_file(path: str, *arrays: np.ndarray) -> None:
    """Write bare arrays one after the other, behind a line with their types and shapes."""
    system, at = locate(path)
    head = json.dumps([[a.dtype.str, a.shape] for a in arrays]).encode() + b"\n"
    with system.open_output_stream(at) as out:
        out.write(head.rjust(-(-len(head) // 8) * 8))
        for values in arrays:
            out.write(np.ascontiguousarray(values).tobytes())
            out.write(bytes(-values.nbytes % 8))


def map_file(path: str) -> list[np.ndarray]:
    """The saved arrays, memory-mapped, so that the workers of a machine share their pages.

    Maps keep no file open, so there may be many.  From a store that can't be
    mapped a file is first copied to a temporary one, which has no name any
    more and goes when the worker ends.
    """
    system, at = locate(path)
    if isinstance(system, fs.LocalFileSystem):
        with open(at, "rb") as source:
            content = _mapped(source)
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(at) as source:
            shutil.copyfileobj(source, copy, 1 << 24)
            copy.flush()
            content = _mapped(copy)
    start, arrays = content.find(b"\n") + 1, []
    for dtype, shape in json.loads(content[:start]):
        values = np.frombuffer(content, dtype=dtype, count=prod(shape), offset=start).reshape(shape)
        arrays.append(values)
        start += -(-values.nbytes // 8) * 8
    return arrays


def _mapped(source: BinaryIO) -> mmap.mmap:
    return mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
