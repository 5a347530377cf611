"""File utilities for any Hadoop-compatible file system, using the Spark session's credentials."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_OUTPUT_NAME_PATTERN = re.compile(r"part-\d+|\w+=")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed :func:`save`."""
    return exists(spark, f"{folder}/_SUCCESS")


@contextmanager
def replacing(
    spark: SparkSession, folder: str, always_draft: bool = False
) -> Iterator[str]:
    """Yield an empty staging directory that replaces ``folder`` only if the block succeeds.

    The previous output stays readable until then, and is afterwards moved to the sibling ``_replaced`` directory. A
    directory containing anything but previous output is rejected, so a mistyped path cannot displace unrelated files.
    If there is nothing to replace, ``folder`` itself is yielded, unless ``always_draft`` is set to hide partial output.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not (
        always_draft
        or fs.exists(hadoop_path)
        and fs.listStatusIterator(hadoop_path).hasNext()
    ):
        yield folder
        return
    if not is_write_complete(spark, folder):
        for name in iterate_names(spark, folder):
            if not _OUTPUT_NAME_PATTERN.match(name):
                raise FileExistsError(
                    f"{folder} is not an earlier output, since it holds {name}"
                )
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    yield f"{parent}/_drafts/{version}"
    if fs.exists(hadoop_path):
        rename(spark, folder, f"{parent}/_replaced/{version}")
    rename(spark, f"{parent}/_drafts/{version}", folder)


def save(
    rows: DataFrame, staging_dir: str, file_format: str, **options: object
) -> None:
    """Write a DataFrame to an empty directory from :func:`replacing`, with a ``_SUCCESS`` marker."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(staging_dir, file_format, "append", **options)


def replace(
    rows: DataFrame, folder: str, file_format: str = "parquet", **options: object
) -> None:
    """Overwrite a directory with a DataFrame, leaving the previous output intact if the write fails."""
    with replacing(rows.sparkSession, folder) as staging_dir:
        save(rows, staging_dir, file_format, **options)


def write_single_file(lines_df: DataFrame, path: str) -> None:
    """Stream a string column through one task to the file ``path``. An existing file is moved to ``_replaced``."""
    spark = lines_df.sparkSession
    parent, _, name = qualify_path(spark, path).rpartition("/")
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staging_dir = f"{parent}/_{version}"
    save(lines_df.coalesce(1), staging_dir, "text", maxRecordsPerFile=0)
    if exists(spark, path):
        rename(spark, path, f"{parent}/_replaced/{version}")
    rename(spark, f"{staging_dir}/{list_names(spark, staging_dir)[0]}", path)
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.delete(hadoop_path, True)


def validate_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the output directory equals or contains the input path."""
    if f"{qualify_path(spark, input_path)}/".startswith(
        f"{qualify_path(spark, output_path)}/"
    ):
        raise ValueError(
            f"The output {output_path} would replace the input {input_path}"
        )


def iterate_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's non-hidden entries, or nothing if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names from :func:`iterate_names` as a sorted list. Intended for small directories."""
    return sorted(iterate_names(spark, folder))


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint (path, size, modification time) that changes when the file or directory is rewritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{path} {size} {fs.getFileStatus(hadoop_path).getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a PyArrow file system URI, for tasks that need to control exact file names."""
    return quote(qualify_path(spark, path), safe="/:@").replace("s3a://", "s3://", 1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically add a small file to a directory. The file must not already exist."""
    temp_path = f"{folder}/_{name}.draft"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, f"{folder}/{name}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, source = _get_fs_and_path(spark, path)
    target = _get_fs_and_path(spark, new_path)[1]
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Could not rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
