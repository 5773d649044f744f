"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def qualified(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching the glob ``pattern``, relative to ``folder``."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(path) or ()
    )
    return ["/".join(location.split("/")[-depth:]) for location in matched_paths]


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the entries directly under ``folder`` that are visible to Spark's readers."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/[!_.]*")
    return len(fs.globStatus(pattern) or ())


def create_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Atomically write a short ``text`` to ``location`` if absent; return whether it was created.

    The text is staged in a directory that is then renamed. On a mounted file system, renaming a
    file would overwrite a concurrent writer's, whereas renaming a directory onto an existing one
    either fails or nests it inside.
    """
    parent = location.rsplit("/", 1)[0]
    token = uuid.uuid4().hex
    fs, staged_file = _get_fs_and_path(spark, f"{parent}/.{token}/{token}")
    with closing(fs.create(staged_file, False)) as stream:
        stream.write(text.encode())
    fs.rename(staged_file.getParent(), _get_fs_and_path(spark, location)[1])
    if exists(spark, f"{location}/{token}"):
        return True
    for staging_dir in (f"{parent}/.{token}", f"{location}/.{token}"):
        fs.delete(_get_fs_and_path(spark, staging_dir)[1], True)
    return False


def read_text(spark: SparkSession, location: str) -> str:
    """Read the text written by ``create_if_absent``."""
    (name,) = matches(spark, location, "[!.]*")
    fs, path = _get_fs_and_path(spark, f"{location}/{name}")
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` now if ``make_temporary_folder`` created it; otherwise do nothing."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)
