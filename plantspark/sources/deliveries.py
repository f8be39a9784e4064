"""Discover a feed's fully delivered files. Each file is checked individually, at any folder depth.

Senders should write to a hidden name or use a common temporary suffix, then rename on completion.
Spark, Hadoop, rsync and most transfer tools do this automatically.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.sources import files

log = logging.getLogger(__name__)

# Suffixes that transfer tools use while a file is still being written.
_IN_PROGRESS_SUFFIXES = (
    "tmp",
    "part",
    "partial",
    "filepart",
    "crdownload",
    "_COPYING_",
)

# Marker, metadata and checksum files that writers create alongside completed data files.
_METADATA_SUFFIXES = ("/_SUCCESS", "/_metadata", "/_common_metadata", ".crc")


def file_path() -> Column:
    """Return the URI-decoded path of each row's source file, for a DataFrame read from files."""
    return decode_uri(F.col("_metadata.file_path"))


def decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def filter_complete_files(df: DataFrame) -> DataFrame:
    """Prune in-progress files from a file scan without opening them. Spark already skips hidden files."""
    return df.filter(
        ~F.substring_index("_metadata.file_name", ".", -1).isin(*_IN_PROGRESS_SUFFIXES)
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the `path`, `size` and `modified` time of each complete, non-empty file under `paths`."""
    files_df = filter_complete_files(
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    )
    return files_df.select(file_path(), "length", "modificationTime").toDF(
        "path", "size", "modified"
    )


def warn_unexpected_paths(
    spark: SparkSession, folder: str, expected_names: Collection[str]
) -> None:
    """Log a warning for each non-hidden entry in `folder` not in `expected_names`, such as a misspelled feed."""
    for path in files.glob_paths(spark, f"{files.escape_pattern(folder)}/[^_.]*"):
        if path.rpartition("/")[2] not in expected_names:
            log.warning("skipping %s, which is named like no feed", path)


def warn_skipped_paths(spark: SparkSession, folder: str) -> list[str]:
    """Log and return the paths skipped under `folder`: hidden files and folders, and in-progress files."""
    skipped = []
    suffix_globs = ",".join(f"*.{suffix}" for suffix in _IN_PROGRESS_SUFFIXES)
    for depth in count() if files.is_folder(spark, folder) else ():
        level_glob = files.escape_pattern(folder) + "/[^_.]*" * depth
        if not files.count_glob_matches(spark, level_glob):
            break
        matches = files.glob_paths(spark, f"{level_glob}/{{_*,.*,{suffix_globs}}}")
        skipped += [path for path in matches if not path.endswith(_METADATA_SUFFIXES)]
    for path in skipped:
        log.warning("skipping %s, which is hidden or unfinished", path)
    return skipped
