"""Reading delivered text files: line numbers across splits, gzip, CRLF, BOM, odd lines."""

from __future__ import annotations

import gzip
import os

from logloom.operators.sampling import sorted_sample
from logloom.sources import delivered
from logloom.sources.logs import parse_access_lines, parse_search_lines
from logloom.sources.sinks import write_tsv
from logloom.sources.text import read_tagged_lines, read_text_lines


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if path.endswith(".gz") else open
    with opener(path, "wb") as fh:
        fh.write(data)


def test_line_numbers_survive_many_splits(spark, scratch):
    lines = [f"line {i}\twith some padding text {'x' * (i % 17)}" for i in range(1, 4001)]
    _write(os.path.join(scratch, "big", "one.txt"), ("\n".join(lines) + "\n").encode())
    _write(os.path.join(scratch, "big", "two.txt"), ("\n".join(lines[:50]) + "\n").encode())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        root = os.path.join(scratch, "big")
        df = read_text_lines(spark, root, root=root)
        assert df.rdd.getNumPartitions() > 10
        got = sorted((r.path, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted([("one.txt", i + 1, s) for i, s in enumerate(lines)] + [("two.txt", i + 1, s) for i, s in enumerate(lines[:50])])
    assert got == expected


def test_endings_bom_gzip_and_blank_lines(spark, scratch):
    root = os.path.join(scratch, "in")
    # Made-up files: a byte-order mark, CRLF, a doubled CR, a blank line, an inner CR, no final LF.
    _write(os.path.join(root, "a", "plain.txt"), "﻿first\r\nsecond\r\r\n\nin\rside\nlast".encode())
    _write(os.path.join(root, "a", "packed.txt.gz"), b"g1\r\ng2\n")
    got = sorted((r.path, r.line_no, r.line) for r in read_text_lines(spark, root, root=root).collect())
    assert got == [
        ("a/packed.txt.gz", 1, "g1"), ("a/packed.txt.gz", 2, "g2"),
        ("a/plain.txt", 1, "﻿first"), ("a/plain.txt", 2, "second\r"), ("a/plain.txt", 3, ""),
        ("a/plain.txt", 4, "in\rside"), ("a/plain.txt", 5, "last"),
    ]
    one = read_text_lines(spark, os.path.join(root, "a", "plain.txt"), root=root)
    assert one.count() == 5


def test_search_and_access_parsing(spark, scratch):
    root = os.path.join(scratch, "delivery")
    # Made-up search lines: good, bad rank, 5 and 7 fields, blank, bad time.
    search_lines = [
        "﻿20260302000440\tu1\t kw \t1\t2\thttp://a.example/",
        "20260302000441\tu2\tkw\tx\t1.0\t",
        "20260302000442\tu3\tkw\t1\t1",
        "20260302000443\tu3\tkw\t1\t1\turl\textra",
        "",
        "20261302000000\tu4\tkw\t-3\t007\turl",
    ]
    _write(os.path.join(root, "b0", "search", "2026-03-02", "log-00.txt"), ("\r\n".join(search_lines) + "\r\n").encode())
    valid, rejected = parse_search_lines(delivered.search_lines(spark, root, root))
    got = sorted((r.line_no, r.qtime is None, r.uid, r.keyword, r.rank, r.click_order, r.url) for r in valid.collect())
    assert got == [
        (1, False, "u1", " kw ", 1, 2, "http://a.example/"),
        (2, False, "u2", "kw", None, None, ""),
        (6, True, "u4", "kw", -3, 7, "url"),
    ]
    assert sorted((r.line_no, r.fields) for r in rejected.collect()) == [(3, 5), (4, 7), (5, 1)]

    # Made-up access lines: plain and gzip; one ends in an empty field.
    fields = ["/p/1", "192.0.2.1", "2026-03-02T00:00:18", "u1", "GET", "200", "100", "-", "agent", "s1", "t1"]
    trailing = fields[:-1] + [""]
    _write(os.path.join(root, "b0", "access", "node-0.log"), ("\t".join(fields) + "\n" + "\t".join(trailing) + "\n").encode())
    _write(os.path.join(root, "b0", "access", "node-1.log.gz"), ("\t".join(fields) + "\n").encode())
    lines = delivered.access_lines(spark, root, root)
    assert parse_access_lines(lines)[0].count() == 3
    assert parse_access_lines(lines, drop_trailing_empty=True)[0].count() == 2
    gz_only = delivered.access_lines(spark, root, root, gzip_only=True)
    assert [r.path for r in gz_only.collect()] == ["b0/access/node-1.log.gz"]


def test_tsv_round_trip_keeps_text(spark, scratch):
    # Made-up values with quotes, padding, tabs-free Unicode and nulls.
    rows = [('"quoted', "  padded  ", None), ("全角　space", "emoji 🙂", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(scratch, "tsv")
    write_tsv(df, out)
    back = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert back == sorted(['"quoted\t  padded  \t', "全角　space\temoji 🙂\tx"])


def test_sorted_sample_keyed_by_position(spark, scratch):
    lines = spark.createDataFrame([(f"p{i % 3}", i, f"text {i:05d}") for i in range(3000)], "path string, line_no long, line string")
    a = sorted_sample(lines, key=["path", "line_no"]).collect()
    b = sorted_sample(lines.repartition(11), key=["path", "line_no"]).collect()
    assert [r.line for r in a] == [r.line for r in b]
    assert [r.line for r in a] == sorted(r.line for r in a)
