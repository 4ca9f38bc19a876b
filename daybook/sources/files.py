"""File and directory utilities for any file system that Spark supports."""

from collections.abc import Collection, Iterator
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, location = locate(spark, path)
    return file_system.exists(location)


def require_no_path_overlap(df: DataFrame, output_path: str) -> None:
    """Raise if `output_path` overlaps an input path of `df`, as writing would delete the input."""
    file_system, location = locate(df.sparkSession, output_path)
    output_uri = _place(file_system.makeQualified(location))
    for input_uri in map(_place, _root_paths(df)):
        if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
            raise ValueError(f"the output {output_path} would replace the input")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, location = locate(spark, path)
    with closing(file_system.open(location)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, location = locate(spark, path)
    with closing(file_system.create(location, False)) as stream:
        stream.write(text.encode())


def move_contents(
    spark: SparkSession, source: str, target: str, leave: Collection[str]
) -> None:
    """Move `source` contents to `target`, except names in `leave`. Safe to retry if interrupted."""
    file_system, destination = locate(spark, target)

    def merge_directory(source_dir, target_dir) -> None:
        for status in file_system.listStatus(source_dir):
            source_path = status.getPath()
            if (name := source_path.getName()) in leave:
                continue
            target_path = target_dir.suffix(f"/{name}")
            if status.isDirectory() and file_system.exists(target_path):
                merge_directory(source_path, target_path)
            elif not file_system.rename(source_path, target_path):
                raise OSError(
                    f"cannot move {source_path.toString()} to {target_path.toString()}"
                )

    file_system.mkdirs(destination)
    merge_directory(locate(spark, source)[1], destination)


def list_subfolders_with_marker(
    spark: SparkSession, parent_dir: str, marker: str
) -> list[str]:
    """List the names of subdirectories that contain the marker file."""
    file_system, pattern = locate(spark, f"{parent_dir}/*/{marker}")
    markers = file_system.globStatus(pattern) or ()
    return [status.getPath().getParent().getName() for status in markers]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, location = locate(spark, path)
    file_system.createNewFile(location)


def _root_paths(df: DataFrame) -> Iterator:
    """Yield the root input paths in a DataFrame's logical plan without listing their contents."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() != "LogicalRelation":
            continue
        if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            yield from map(roots.apply, range(roots.size()))


def _place(location) -> str:
    """Normalize a path's URI so that `file:/a` and `file:///a/` compare equal."""
    parts = urlsplit(location.toUri().toString())
    return f"{parts.scheme}://{parts.netloc}{parts.path.rstrip('/')}/"
