"""Delivered text files as DataFrames of numbered lines.

Spark's text source gives lines but no line numbers. ``number_lines`` recovers them without
moving lines between tasks: every file split is read by one task in order, so the position of a
row within its split is its ``monotonically_increasing_id`` minus the split's first id, and the
lines of earlier splits of the same file are counted by a small aggregate (one row per split).
Gzip files are read whole by one task each, since they cannot be split; spread large inputs
over several files for parallel reading.

Lines are cut at ``\\n`` only, so a carriage return inside a line stays in it and a trailing one
is removed by the reader functions rather than by Hadoop's mixed line-ending rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.text import strip_bom

_BOM = "﻿"
# Files whose size says nothing about the length of their lines.
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_GLOB_SPECIAL = set("{}[]*?\\,")


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def strip_root(path: Column, root: str | None) -> Column:
    """``path`` made relative to ``root`` when it lies under it."""
    if not root:
        return path
    prefix = _strip_scheme(root).rstrip("/") + "/"
    pos = F.instr(path, prefix)
    start = pos + F.lit(len(prefix))
    return F.when(pos > 0, path.substr(start, F.length(path))).otherwise(path)


def relative_path(file_uri: Column, root: str | None) -> Column:
    """The decoded path of a file, made relative to ``root`` when it lies under it."""
    # File paths come back URI-encoded; a literal '+' stays '+', so protect it before decoding.
    decoded = F.url_decode(F.regexp_replace(file_uri, r"\+", "%2B"))
    return strip_root(decoded, root)


def number_lines(raw: DataFrame, root: str | None = None, restore_bom: bool = True) -> DataFrame:
    """Number the lines of each file.

    ``raw`` has ``file`` (the file URI), ``block_start``, ``file_size`` and ``line`` as read by the
    text source, in scan order. The result has ``path``, ``line_no`` (1-based within its file),
    ``line``. With ``restore_bom`` a byte-order mark that the Hadoop reader silently skips at the
    start of an uncompressed file is put back on line 1, found by comparing the file size with the
    bytes of its lines. A column ``modified`` stays.
    """
    pos = raw.withColumn("_pos", F.monotonically_increasing_id())
    blocks = pos.groupBy("file", "block_start", "file_size").agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line") + F.lit(1)).alias("_bytes"),
    )
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")
    blocks = blocks.select(
        "file",
        "block_start",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        # Bytes of the file not accounted for by its lines and line feeds: 0 or -1 normally,
        # 3 or 2 when a UTF-8 byte-order mark was skipped.
        (F.col("file_size") - F.sum("_bytes").over(whole)).alias("_unread"),
    )
    # One row per file split: input bytes / split size rows (about 150 bytes each, so a million
    # splits, over 100 TB at 128 MB, is about 150 MB). Broadcasting it keeps every line in place.
    numbered = pos.join(F.broadcast(blocks), ["file", "block_start"], "inner")
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    line = F.col("line")
    if restore_bom:
        bom_skipped = (line_no == 1) & (F.col("_unread") >= 2) & ~F.col("file").rlike(_COMPRESSED)
        line = F.when(bom_skipped, F.concat(F.lit(_BOM), line)).otherwise(line)
    return numbered.select(
        relative_path(F.col("file"), root).alias("path"),
        line_no.alias("line_no"),
        line.alias("line"),
        *[c for c in raw.columns if c == "modified"],
    )


def _scan(spark: SparkSession, paths: str | Sequence[str], path_glob: str | None, recursive: bool) -> DataFrame:
    reader = spark.read.format("text").option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.load(_as_list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("line"),
    )


def read_plain_lines(spark: SparkSession, paths: str | Sequence[str], path_glob: str | None = None) -> DataFrame:
    """``path`` and ``line`` of text files in one scan, for work that needs no line numbers.

    The line ending, a carriage return included, and a byte-order mark at a file's start are gone;
    the text source drops the latter itself, and one further on belongs to its line.
    """
    raw = _scan(spark, paths, path_glob, recursive=True)
    return raw.select(relative_path(F.col("file"), None).alias("path"), F.regexp_replace("line", "\r\\z", "").alias("line"))


def has_files(spark: SparkSession, path: str, path_glob: str = "*") -> bool:
    """Whether a file matching ``path_glob`` lies at or under ``path``; names are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", path_glob)
    return bool(files.load(path).select("path").head(1))


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    root: str | None = None,
    path_glob: str | None = None,
    recursive: bool = True,
    with_modified: bool = False,
) -> DataFrame:
    """Read text files (plain or ``.gz``) from files and folders, one row per line.

    Returns ``path`` (relative to ``root`` when given), ``line_no`` and ``line`` without its line
    ending, a trailing carriage return counting as part of the ending. Nothing else is changed.
    ``with_modified`` adds ``modified``, when the line's file was last written.
    """
    raw = _scan(spark, paths, path_glob, recursive)
    lines = number_lines(raw if with_modified else raw.drop("modified"), root)
    return lines.withColumn("line", F.regexp_replace("line", "\r\\z", ""))


def tag_by_suffix(lines: DataFrame, suffix_to_tag: Mapping[str, str], path_col: str = "path") -> DataFrame:
    """Add ``tag`` from the first suffix (in mapping order) that the path ends with; drop the rest."""
    tag = None
    for suffix, value in suffix_to_tag.items():
        cond = F.col(path_col).endswith(suffix)
        tag = F.when(cond, F.lit(value)) if tag is None else tag.when(cond, F.lit(value))
    if tag is None:
        raise ValueError("suffix_to_tag is empty")
    return lines.withColumn("tag", tag).where(F.col("tag").isNotNull())


def suffix_glob(suffixes: Sequence[str]) -> str | None:
    """A file-name glob matching any of the suffixes, or None when a suffix spans folders."""
    if any("/" in s or _GLOB_SPECIAL & set(s) for s in suffixes):
        return None
    return "*{" + ",".join(suffixes) + "}"


DEFAULT_SIDES = {"a.txt": "a", "b.txt": "b"}


def read_tagged_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    suffix_to_tag: Mapping[str, str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read delivered lines and tag each by the suffix of its file name.

    Only files matching a suffix are listed for reading when the suffixes are plain names.
    Returns ``path``, ``line_no``, ``tag`` and ``line`` without its line ending and without a
    leading byte-order mark on line 1.
    """
    mapping = dict(suffix_to_tag or DEFAULT_SIDES)
    lines = read_text_lines(spark, paths, root=None, path_glob=suffix_glob(list(mapping)))
    # Suffixes are tested on the whole path, so one naming a folder still matches under any root.
    tagged = tag_by_suffix(lines, mapping)
    return tagged.select(
        strip_root(F.col("path"), root).alias("path"), "line_no", "tag", strip_bom("line", "line_no").alias("line")
    )
