"""File system utilities and writers that overwrite a job's previous output.

Paths are resolved through the Hadoop FileSystem API, so they may be local, on HDFS or in an object store.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(directory: str, name: str) -> str:
    """Return the path of `name` inside `directory`."""
    return f"{str(directory).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under `path` and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def replace_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `output_dir` with `rows` and read it back."""
    path = _validate_output_path(rows.sparkSession, output_dir, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_lines(lines_df: DataFrame, output_dir: str, name: str) -> str:
    """Overwrite the directory `name` in `output_dir` with a single text column and return its path."""
    path = _validate_output_path(lines_df.sparkSession, output_dir, name)
    lines_df.write.mode("overwrite").text(path)
    return path


def _validate_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the output path, raising `FileExistsError` if it contains anything other than Spark output."""
    path = join_path(output_dir, name)
    unexpected = [
        entry
        for entry in list_directory(spark, path)
        if not entry.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which no earlier run wrote; choose another output folder"
        )
    return path
