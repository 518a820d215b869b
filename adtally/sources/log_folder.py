"""Read and manage the landing folder where collectors deliver log files."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, count
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    raise_error,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from adtally.limits import bytes_per_batch
from adtally.stores.files import FileEntry, Folder, literal_path

DONE_SUFFIX = ".done"
# By default, a file stream skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# These formats are decompressed by one task. Above this size, repartition to parse in parallel.
_UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".lz4", ".snappy", ".deflate")
LARGE_ARCHIVE_BYTES = 64 << 20

# Each rename or size lookup is a file system round trip, so run them concurrently.
_MAX_CONCURRENT_CALLS = 16
# `hdfs dfs -put` uses this suffix while it copies.
_COPYING_SUFFIX = "._COPYING_"
_PARTITION_PREFIX = "file_name="
# Stored lines may contain newlines, so the restored line terminator includes a record separator.
_RESTORED_LINE_END = "\x1e\n"


def is_pending(file_name: Column) -> Column:
    """Check whether a log has yet to be processed."""
    return ~file_name.endswith(DONE_SUFFIX)


def log_name(log: FileEntry) -> str:
    """Return the `file_name` value assigned to a log's lines."""
    if log.name.startswith(_PARTITION_PREFIX):
        return unquote(log.name.removeprefix(_PARTITION_PREFIX))
    return log.name


class LogFolder:
    """A folder of atomically delivered logs. A log is pending until its name ends in `.done`.

    A log is a text file, optionally compressed, or a folder of such files. A Spark partition
    folder named `file_name=NAME` is treated as the log NAME. Entries starting with `_` or `.` are
    hidden, so in-progress uploads can use those prefixes.

    Lines are terminated by `line_end`, or by LF, CR or CRLF by default.
    """

    def __init__(self, spark: SparkSession, path: str, line_end: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.line_end = line_end

    def logs(self) -> list[FileEntry]:
        """List all logs, sorted by name."""
        return sorted(
            self.folder.entries(lambda name: not _is_hidden(name)), key=log_name
        )

    def pending(self) -> list[FileEntry]:
        """List pending logs, sorted by name. For processed logs, only the name is fetched."""
        return sorted(self.folder.entries(_is_pending_name), key=log_name)

    def listing(self) -> DataFrame:
        """Return the `file_name` and `modified_at` of each pending log."""
        logs = self.pending()
        names = pa.array(map(log_name, logs), pa.string())
        modified_times = pa.array(
            [log.modified_ms for log in logs], pa.timestamp("ms", "UTC")
        )
        return self.spark.createDataFrame(
            pa.table({"file_name": names, "modified_at": modified_times})
        )

    def read(self, logs: Sequence[FileEntry]) -> DataFrame:
        """Read the given logs into a DataFrame with `file_name` and `line` columns."""
        lines = self._scan([log for log in logs if not _is_large_archive(log)])
        if large_archives := list(filter(_is_large_archive, logs)):
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            lines = lines.union(self._scan(large_archives).repartition(num_partitions))
        return lines

    def watch(self) -> DataFrame:
        """Stream `file_name` and `line`, processing any backlog in size-limited micro-batches.

        A multi-file log may be split across batches. Processed logs are filtered out by path, so
        they are never opened.
        """
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", bytes_per_batch(self.spark)
        )
        text = reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).text(
            literal_path(self.folder.path),
            lineSep=self.line_end,
            recursiveFileLookup=True,
        )
        return self._named(text).filter(is_pending(col("file_name")))

    def sizes(self, logs: Sequence[FileEntry]) -> list[int]:
        """Return the size of each log in bytes."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            return list(pool.map(self.folder.size, (log.name for log in logs)))

    def mark_done(self, *logs: FileEntry) -> None:
        """Rename each log to `NAME.done`, or to `NAME.2.done` and so on if that name is taken."""
        used_names = set(self.folder.names())
        target_names = []
        for log in logs:
            stems = chain([log.name], (f"{log.name}.{number}" for number in count(2)))
            candidates = (stem + DONE_SUFFIX for stem in stems)
            target_names.append(
                next(name for name in candidates if name not in used_names)
            )
            used_names.add(target_names[-1])
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(self.folder.move, (log.name for log in logs), target_names))

    def _scan(self, logs: Sequence[FileEntry]) -> DataFrame:
        paths = [literal_path(self.folder / log.name) for log in logs]
        text = self.spark.read.text(
            paths, lineSep=self.line_end, recursiveFileLookup=True
        )
        return self._named(text)

    def _named(self, text: DataFrame) -> DataFrame:
        # The path is a URI: `scheme:/a/b` or `scheme://authority/a/b`.
        segment_count = self.folder.depth + (4 if "://" in self.folder.path else 2)
        entry_name = substring_index(
            substring_index("_metadata.file_path", "/", segment_count), "/", -1
        )
        named_lines_df = text.select(
            _url_decode(entry_name).alias("name"), col("value").alias("line")
        )
        name = col("name")
        partition_value = _url_decode(substr(name, lit(len(_PARTITION_PREFIX) + 1)))
        file_name = when(name.startswith(_PARTITION_PREFIX), partition_value).otherwise(
            name
        )
        return named_lines_df.select(file_name.alias("file_name"), "line")


def restore_logs(lines: DataFrame, path: str) -> LogFolder:
    """Write `file_name` and `line` rows to a new log folder for reprocessing.

    Each log becomes a folder of part files, so very large logs are not written by a single task.
    Rows that would not round-trip raise an error.
    """
    name, line = col("file_name"), col("line")
    is_invalid = (
        (name == "")
        | name.endswith(_COPYING_SUFFIX)
        | line.contains(_RESTORED_LINE_END)
    )
    error_expr = raise_error(
        format_string("the log '%s' cannot be restored as a file", name)
    )
    validated_df = lines.select(
        name, when(is_invalid, error_expr).otherwise(line).alias("line")
    )
    validated_df.write.partitionBy("file_name").text(path, lineSep=_RESTORED_LINE_END)
    return LogFolder(lines.sparkSession, path, _RESTORED_LINE_END)


def _is_hidden(name: str) -> bool:
    """Check whether Spark's file readers ignore an entry with this name."""
    return name.startswith(("_", ".")) or name.endswith(_COPYING_SUFFIX)


def _is_pending_name(name: str) -> bool:
    return not _is_hidden(name) and not name.endswith(DONE_SUFFIX)


def _is_large_archive(log: FileEntry) -> bool:
    return log.name.endswith(_UNSPLITTABLE_SUFFIXES) and log.size > LARGE_ARCHIVE_BYTES


def _url_decode(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)
