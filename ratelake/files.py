"""Directory listing and marker file utilities for Hadoop-compatible file systems."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to an anchored regular expression."""
    compiled = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(pattern)
    return rf"(?s)\A(?:{compiled.pattern()})\z"


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema in a Parquet file's footer as a string, without starting a Spark job."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), get_fs_and_path(spark, path)[1]
    )
    return footer.getFileMetaData().getSchema().toString()


def find_any_child(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary entry, or None if the directory is missing or empty."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return a text file's contents, or an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
