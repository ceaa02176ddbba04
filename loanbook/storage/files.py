"""File utilities backed by the Hadoop FileSystem that Spark resolves for each path."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from loanbook.errors import InvalidSettings, MissingOutput


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Join the paths in the JVM, because fetching thousands one by one over Py4J takes seconds.
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString(
        "\n"
    )
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, such as a commit marker or run settings. Fails if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingOutput(f"{path} does not exist")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def concatenate_files(
    spark: SparkSession, path: str, parts: Iterable[bytes | tuple[str, int]]
) -> None:
    """Stream parts into a new file in order. Each is raw bytes or a ``(path, start offset)`` pair."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as target:
        for part in parts:
            if isinstance(part, bytes):
                target.write(part)
                continue
            with closing(
                file_system.open(_resolve_hadoop_path(spark, part[0])[1])
            ) as source:
                source.seek(part[1])
                source.transferTo(target)


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{unique_name(label)}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def publish_file(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    """Publish single-partition Spark output under a fixed file name.

    ``write`` saves to a new staging folder next to the target. The part file is then atomically
    renamed to the target, so readers see either the old file or the new one, never a partial write.
    """
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.isDirectory(destination):
        raise InvalidSettings(f"{target} is a folder; a file name is needed")
    parent = file_system.makeQualified(destination).getParent().toString()
    staging = f"{parent}/{unique_name('_staging')}"
    try:
        write(staging)
        (part_file,) = (
            name for name in list_names(spark, staging) if name.startswith("part-")
        )
        # Delete the local checksum file, or the rename would move it into the target folder too.
        file_system.delete(
            _resolve_hadoop_path(spark, f"{staging}/.{part_file}.crc")[1], False
        )
        _rename_with_overwrite(spark, f"{staging}/{part_file}", destination)
    finally:
        file_system.delete(_resolve_hadoop_path(spark, staging)[1], True)


def _rename_with_overwrite(
    spark: SparkSession, path: str, destination: JavaObject
) -> None:
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.exists(destination) and file_system.rename(source, destination):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(source, destination, options)
