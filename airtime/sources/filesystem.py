"""File system helpers for operations beyond DataFrame reads and writes.

These use the Hadoop FileSystem API, so they support any path Spark can write to. They never delete
or overwrite data. File renames must be atomic; directory renames need not be.
"""

import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, skipping hidden entries as Spark does."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, target = resolve(spark, path)
    if fs.exists(target) or not fs.rename(resolve(spark, draft)[1], target):
        raise FileExistsError(
            f"Could not publish {path}; another writer may have taken it."
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file non-atomically. Use only for paths with no concurrent readers."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    staging_path = f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
    write_file(spark, staging_path, content)
    publish(spark, staging_path, path)


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file atomically."""
    create_file_atomically(spark, path, text.encode())
