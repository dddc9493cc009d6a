"""Read landed text files as rows of ``file_path``, ``landed_at`` and ``line``.

``file_path`` is relative to the landing directory and ``landed_at`` is the modification time in
UTC. For files replayed from the archive, both are decoded from the directory name instead.
"""

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.clock import from_micros
from cohortkit.functions.columns import alias_columns
from cohortkit.session import parallel_listing
from cohortkit.sources.location import Location, arrow_file_system
from cohortkit.sources.scratch import ship_library

LINE_SCHEMA = "line string"
REPLAY_FOLDER = "replayed"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINES_PER_BATCH = 10_000


def replay_folder_name(file_path: Column, part: Column, landed_at: Column) -> Column:
    """Encode source file metadata as a path- and URI-safe directory name that sorts by ``part``."""
    origin = F.concat_ws(
        "@", F.format_string("%06d", part), landed_at.cast("string"), file_path
    )
    return F.translate(
        F.replace(F.url_encode(origin), F.lit("*"), F.lit("%2A")), "%", "~"
    )


def _file_origin_columns(landing: Location) -> list[Column]:
    uri = F.col("_metadata.file_path")
    marker = f"/{REPLAY_FOLDER}="
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    root = landing.absolute().rstrip("/") + "/"
    relative_path = F.substr(path, F.instr(path, root) + len(root))
    mtime = from_micros(F.unix_micros(F.col("_metadata.file_modification_time")))

    folder = F.substring_index(F.substring_index(uri, marker, -1), "/", 1)
    origin = F.split(F.url_decode(F.replace(folder, F.lit("~"), F.lit("%"))), "@", 3)
    return alias_columns(
        file_path=F.when(uri.contains(marker), origin[2]).otherwise(relative_path),
        landed_at=F.when(
            uri.contains(marker), origin[1].cast("timestamp_ntz")
        ).otherwise(mtime),
    )


def _load(
    landing: Location, patterns: list[str], source: str, **options: str
) -> DataFrame:
    paths = [
        (landing / match).path
        for pattern in patterns
        for match in landing.glob(pattern)
    ]
    return _load_paths(landing, paths, source, **options)


def _load_paths(
    landing: Location, paths: list[str], source: str, **options: str
) -> DataFrame:
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    with parallel_listing(landing.spark):
        return landing.spark.read.load(escaped_paths, source, **options)


def read_lines(landing: Location, patterns: list[str]) -> DataFrame:
    """Recursively read lines from all files in the directories matching the glob patterns."""
    lines_df = _load(landing, patterns, "text", schema=LINE_SCHEMA, **_TEXT_OPTIONS)
    return lines_df.select(*_file_origin_columns(landing), "line")


def list_files(landing: Location, patterns: list[str]) -> DataFrame:
    """List the files :func:`read_lines` would read, with full ``path``, without opening them."""
    files_df = _load(landing, patterns, "binaryFile", recursiveFileLookup="true")
    return files_df.select(*_file_origin_columns(landing), "path")


def read_listed_files(landing: Location, files_df: DataFrame) -> DataFrame | None:
    """Read lines from a subset of :func:`list_files` output, or return None if it is empty."""
    if not (paths := [path for (path,) in files_df.select("path").collect()]):
        return None
    lines_df = _load_paths(landing, paths, "text", schema=LINE_SCHEMA, **_TEXT_OPTIONS)
    return lines_df.select(*_file_origin_columns(landing), "line")


def stream_lines(landing: Location, pattern: str) -> DataFrame:
    """Stream lines from existing and newly landed files, with the :func:`read_lines` schema."""
    reader = landing.spark.readStream.schema(LINE_SCHEMA).options(**_TEXT_OPTIONS)
    return (
        reader.format("text")
        .load((landing / pattern).path)
        .select(*_file_origin_columns(landing), "line")
    )


def read_ordered_lines(landing: Location, patterns: list[str]) -> DataFrame:
    """Read plain and ``.zip`` files like :func:`read_lines`, adding a ``position`` column.

    Sorting by ``position`` restores the line order within each file.
    """
    lines_df = (
        _load(landing, patterns, "text", schema=LINE_SCHEMA, **_TEXT_OPTIONS)
        .filter(~F.col("_metadata.file_name").endswith(".zip"))
        .select(
            *_file_origin_columns(landing),
            "line",
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    archives_df = _load(
        landing,
        patterns,
        "binaryFile",
        pathGlobFilter="*.zip",
        recursiveFileLookup="true",
    )
    if archives_df.inputFiles():
        unzipped_df = _unzip(archives_df.select(*_file_origin_columns(landing), "path"))
        lines_df = lines_df.unionByName(unzipped_df, allowMissingColumns=True)
    return lines_df.select(
        "file_path",
        "landed_at",
        "line",
        F.struct("part", "block", "number").alias("position"),
    )


def _unzip(archives_df: DataFrame) -> DataFrame:
    """Read lines from zip archives, treating each member as a file under the archive's path.

    Tasks receive only the paths and stream the members, so archives need not fit in memory.
    """

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = arrow_file_system(row["path"])
            archive = zipfile.ZipFile(file_system.open_input_file(path))
            for name in archive.namelist():
                reader = io.TextIOWrapper(
                    archive.open(name), "utf-8-sig", "replace", newline="\n"
                )
                numbered_lines = enumerate(reader)
                while chunk := list(islice(numbered_lines, _LINES_PER_BATCH)):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file_path": [f"{row['file_path']}/{name}"] * len(chunk),
                            "landed_at": [row["landed_at"]] * len(chunk),
                            "line": [line.removesuffix("\n") for _, line in chunk],
                            "number": [line_no for line_no, _ in chunk],
                        }
                    )

    ship_library(archives_df.sparkSession)
    schema = "file_path string, landed_at timestamp_ntz, line string, number bigint"
    return archives_df.mapInArrow(read_members, schema)
