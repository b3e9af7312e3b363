"""Directory listings via the Hadoop FileSystem API, which supports every path that Spark can read.

Each listing takes a constant number of Py4J calls, regardless of how many entries it has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# Writer options that force a _SUCCESS marker on commit, even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Metadata files created by writers and file browsers: commit markers, checksums and folder settings.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(?:started|committed)_\d+|\..*\.crc|\.DS_Store"
)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_file_system(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it doesn't exist."""
    return sorted(
        path.split("/")[-1]
        for (path,) in _glob(spark, f"{_escape_glob(folder)}/{pattern}", "getPath")
    )


def finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` commit marker."""
    return sorted(
        path.split("/")[-2]
        for (path,) in _glob(spark, f"{_escape_glob(folder)}/*/_SUCCESS", "getPath")
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file in a directory, keyed by file name."""
    return {
        path.split("/")[-1]: size
        for path, size in _files(spark, f"{_escape_glob(folder)}/*").items()
    }


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers silently skip a file with this name."""
    return name.startswith(("_", "."))


def list_hidden_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty hidden files for a file path, directory or glob pattern, excluding metadata files."""
    sizes = _files(spark, path) | _files(spark, f"{path}/[_.]*")
    names = {file: file.split("/")[-1] for file, size in sizes.items() if size}
    return sorted(
        file
        for file, name in names.items()
        if is_hidden(name) and not _MARKER_FILE_PATTERN.fullmatch(name)
    )


def decode_path(uri: Column | str) -> Column:
    """Decode a percent-encoded path or file name from ``_metadata``, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _escape_glob(folder: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)


def _files(spark: SparkSession, pattern: str) -> dict[str, int]:
    entries = _glob(spark, pattern, "getPath", "getLen", "isFile")
    return {path: int(size) for path, size, is_file in entries if is_file == "true"}


def _glob(spark: SparkSession, pattern: str, *getters: str) -> list[tuple[str, ...]]:
    """Call the given ``FileStatus`` getters on each glob match and return the results as strings."""
    fs, hadoop_path = get_file_system(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    iterators = getattr(spark._jvm, "org.apache.commons.collections4.IteratorUtils")
    invoker = getattr(
        spark._jvm, "org.apache.commons.collections4.TransformerUtils"
    ).invokerTransformer
    join = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").join
    columns = (
        iterators.transformedIterator(iterators.getIterator(statuses), invoker(getter))
        for getter in getters
    )
    return list(zip(*(join(values, "\0\0").split("\0\0") for values in columns)))
