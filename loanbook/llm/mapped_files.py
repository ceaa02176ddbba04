"""Write arrays to shared storage so that other tasks can memory-map them."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from loanbook.storage.task_files import resolve_path


def write_arrays(uri: str, arrays: Sequence[np.ndarray | pa.Array]) -> None:
    """Write an Arrow file via a temporary path, so a failed task leaves no partial file at ``uri``."""
    fs, path = resolve_path(uri)
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, names=[str(i) for i in range(len(arrays))])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    fs.move(temp_path, path)


def map_arrays(uri: str) -> list[pa.Array]:
    """Read a file's arrays, memory-mapped on a mounted filesystem or else backed by one in-memory copy."""
    fs, path = resolve_path(uri, memory_map=True)
    with fs.open_input_file(path) as source:
        return [
            column.values for column in pa.ipc.open_file(source).get_batch(0).columns
        ]
