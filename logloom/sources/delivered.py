"""What a job reads, and the kinds of files in a mixed delivery tree.

A job takes the path it is given: a typed table, or text files of any name. Only for a ``Source``
marked as a ``tree``, which holds several kinds of files, are these told apart by folder and suffix:

* search logs: ``.../search/.../*.txt``, six tab-separated fields
* access logs: ``.../access/...*.log`` or ``*.gz``, eleven tab-separated fields
* user lookup: ``.../lookup/users.txt``, ``uid<TAB>info[<TAB>extra...]``
* join sides: files ending ``a.txt`` and ``b.txt``, comma-separated

Each reader lists only files whose names can match (a glob on the file name), then keeps the
paths in the right folder. Lines come back as ``path, line_no, line`` with the line ending and a
leading byte-order mark on line 1 removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import strip_bom
from logloom.sources.text import has_files, read_plain_lines, read_text_lines, strip_root


@dataclass(frozen=True)
class Source:
    """An input path with its format: "parquet", "text", or "auto" to look for Parquet files.

    ``tree`` marks a folder that holds several kinds of delivered text files.
    """

    path: str
    fmt: str = "auto"
    tree: bool = False

    def is_table(self, spark: SparkSession) -> bool:
        if self.fmt not in ("auto", "parquet", "text"):
            raise ValueError(f"unknown format {self.fmt!r}")
        if self.fmt == "auto":
            return not self.tree and has_files(spark, self.path, "*.parquet")
        return self.fmt == "parquet"

    def lines(self, spark: SparkSession, of_tree: Callable[..., DataFrame], numbered: bool) -> DataFrame:
        """The source's text lines, with ``line_no`` if ``numbered``; an error without any file."""
        if self.tree:
            return of_tree(spark, self.path, self.path)
        if not has_files(spark, self.path):
            raise FileNotFoundError(f"no files under {self.path}")
        if numbered:
            return _clean(read_text_lines(spark, self.path, with_modified=True), self.path)
        return read_plain_lines(spark, self.path)

# Folder and name tests look at the whole path, so a root that is itself the search or lookup
# folder still counts; the path is made relative to the root afterwards.


def _in_folder(name: str):
    """True for paths with a folder called ``name`` anywhere, the first one included."""
    return F.concat(F.lit("/"), F.col("path")).contains(f"/{name}/")


def _read(spark: SparkSession, paths, glob: str) -> DataFrame:
    return read_text_lines(spark, paths, root=None, path_glob=glob)


def _clean(lines: DataFrame, root: str | None) -> DataFrame:
    return lines.select(
        strip_root(F.col("path"), root).alias("path"),
        "line_no",
        strip_bom("line", "line_no").alias("line"),
        *[c for c in lines.columns if c == "modified"],
    )


def search_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Lines of search-log files (a ``/search/`` folder, ``.txt`` suffix)."""
    lines = _read(spark, paths, "*.txt")
    return _clean(lines.where(_in_folder("search")), root)


def access_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None, gzip_only: bool = False) -> DataFrame:
    """Lines of access-log files (an ``/access/`` folder, ``.log`` or any ``.gz``)."""
    glob = "*.gz" if gzip_only else "*{.log,.gz}"
    lines = _read(spark, paths, glob)
    return _clean(lines.where(_in_folder("access")), root)


def lookup_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Lines of user lookup files (``lookup/users.txt``), with the time ``modified`` of their file."""
    lines = read_text_lines(spark, paths, path_glob="users.txt", with_modified=True)
    lines = lines.where(F.col("path").endswith("/lookup/users.txt"))
    return lines.select(strip_root(F.col("path"), root).alias("path"), "line_no", strip_bom("line", "line_no").alias("line"), "modified")
