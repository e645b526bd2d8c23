"""Files that tasks read and write themselves, on any file system that Arrow can open."""

import pyarrow as pa
from pyarrow import fs


def create_file(uri: str) -> pa.NativeFile:
    files, path = fs.FileSystem.from_uri(uri)
    files.create_dir(path.rpartition("/")[0])
    return files.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    files, path = fs.FileSystem.from_uri(uri)
    return files.open_input_file(path)
