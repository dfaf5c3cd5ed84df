"""Funnels, page types, periods, corrections and user activity on small made-up logs."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from logloom.operators import corrections, related, sketches
from logloom.plans import jobs
from logloom.sources import text


def requests(spark, rows):
    """Access-log rows from (session, minute, uri, uid)."""
    start = dt.datetime(2026, 3, 2)
    data = [(i, uri, start + dt.timedelta(minutes=minute), uid, session) for i, (session, minute, uri, uid) in enumerate(rows)]
    return spark.createDataFrame(data, "row_id bigint, uri string, ts timestamp_ntz, uid string, session string")


def plain_types(uris, min_uris):
    found = {}

    def split(group, kept):
        heads = defaultdict(list)
        for uri, parts in group:
            heads[parts[0]].append((uri, parts[1:]))
        named = defaultdict(list)
        for head, own in heads.items():
            named[head if head == "" or len(own) >= min_uris else "*", head == "" or len(own) >= min_uris] += own
        for (name, _), own in named.items():
            found.update({uri: "/".join([*kept, name]) for uri, parts in own if not parts})
            if rest := [(uri, parts) for uri, parts in own if parts]:
                split(rest, [*kept, name])

    split([(uri, uri.split("?")[0].split("/")) for uri in uris], [])
    return found


def test_periods_count_a_returning_visitor_once(spark):
    day = 24 * 60
    log = requests(spark, [("s", 0, "/", "a"), ("s", 1, "/", "b"), ("s", day, "/", "a"), ("s", 3 * day, "/", "")])
    found = sketches.visitors_by_period(sketches.daily_visitors(log)).collect()
    number = {(r.first_day.day, r.last_day.day): (r.requests, r.visitors_estimate) for r in found}
    assert number == {(2, 2): (2, 2), (2, 3): (3, 2), (2, 5): (4, 3), (3, 3): (1, 1), (3, 5): (2, 2), (5, 5): (1, 1)}


def one_slip(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    differ = [i for i in range(len(a)) if a[i] != b[i]]
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swapped


def test_corrections_equal_comparing_all_keywords(spark):
    draw = random.Random(8)
    users = {"".join(draw.choice("abé金") for _ in range(draw.randrange(7))): draw.randrange(1, 9) for _ in range(250)}
    users |= {"x" * 3000: 1, "x" * 2999: 5, "x" * 1500 + "y" + "x" * 1499: 2}
    log = spark.createDataFrame([(k, f"u{i}") for k, n in users.items() for i in range(n) for _ in range(2)], "keyword string, uid string")
    wanted = set()
    for k, n in users.items():
        better = sorted((-m, w) for w, m in users.items() if m >= 2 * n and one_slip(k, w)) if len(k) >= 4 else []
        if better:
            wanted.add((k, n, better[0][1], -better[0][0]))
    assert {tuple(r) for r in corrections.keyword_corrections(log).collect()} == wanted


@pytest.mark.parametrize("k,busy", [(1, 0.5), (2, 0.9), (3, 0.2), (50, 0.5)])
def test_similar_keywords_equal_scoring_all_pairs(spark, k, busy):
    draw = random.Random(9)
    # Two pages belong to many keywords, the others to few.
    page = lambda: draw.choice(["hot", "warm"]) if draw.random() < busy else f"p{draw.randrange(60)}"
    rows = [(f"k{draw.randrange(80)}", draw.choice(["", page(), page()]), f"u{draw.randrange(30)}") for _ in range(1500)]
    rows += [("alone", "own", "u"), ("nothing", "", "u"), ("金", "hot", ""), ("", "hot", "u")] * 2
    users, word, at = defaultdict(int), defaultdict(int), defaultdict(dict)
    for keyword, url, _ in {r for r in rows if r[1]}:
        users[keyword, url] += 1
        word[keyword] += 1
        at[url][keyword] = 0
    scores = defaultdict(lambda: defaultdict(float))
    for url, keywords in at.items():
        total = sum(users[r, url] for r in keywords)
        for q in keywords:
            for r in keywords:
                if q != r:
                    scores[q][r] += users[q, url] / word[q] * users[r, url] / total
    wanted = {}
    for q, others in scores.items():
        for place, r in enumerate(sorted(others, key=lambda r: (-round(others[r], 12), r.encode()))[:k], 1):
            wanted[q, place] = (r, pytest.approx(others[r]))
    log = spark.createDataFrame(rows, "keyword string, url string, uid string")
    assert {(r.keyword, r.place): (r.similar_keyword, r.score) for r in related.similar_keywords(log, k).collect()} == wanted


def deliver(path, text, pack=bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(pack(text.encode()))


@pytest.mark.parametrize("pack,suffix", [(bytes, ".any"), (gzip.compress, ".sta.gz"), (bz2.compress, ".bz2")])
def test_user_activity_reads_files_of_any_name(spark, scratch, pack, suffix):
    search = lambda uid: f"20260302000000\t{uid}\tword\t1\t1\thttp://a.example/"
    visit = lambda uid: "\t".join(["/", "192.0.2.1", "2026-03-02T00:00:00", uid, "GET", "200", "1", "-", "agent", "s", "t"])
    # A byte-order mark counts as one only at the start of a file.
    deliver(f"{scratch}/in/s/one{suffix}", f"﻿{search('a')}\r\n{search('')}\nshort\tline\n", pack)
    deliver(f"{scratch}/in/s/deep/two{suffix}", f"{search('a')}\n{search(chr(0xFEFF) + 'a')}\n", pack)
    deliver(f"{scratch}/in/a{suffix}", f"{visit('a')}\n{visit('b')}\n{visit('b')}\textra\n", pack)
    deliver(f"{scratch}/in/l/z{suffix}", "a\told\nb\t\nc\tnobody\n", pack)
    deliver(f"{scratch}/in/l/a{suffix}", "﻿a\tolder\na\tnew\n", pack)
    # The file written later counts, whatever its name.
    os.utime(f"{scratch}/in/l/z{suffix}", (1_700_000_000, 1_700_000_000))
    found = jobs.user_activity_job(spark, f"{scratch}/in/s", f"{scratch}/in/a{suffix}", f"{scratch}/in/l", f"{scratch}/out")
    assert {tuple(r) for r in found.collect()} == {("a", 2, 1, "new"), ("", 1, 0, None), ("﻿a", 1, 0, None), ("b", 0, 1, None)}
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        jobs.user_activity_job(spark, f"{scratch}/in/s", f"{scratch}/empty", f"{scratch}/in/l", f"{scratch}/out2")


def test_byte_order_marks_inside_a_file_stay(spark, scratch):
    deliver(f"{scratch}/marks", "﻿first\n﻿second\n")
    plain = sorted(r.line for r in text.read_plain_lines(spark, f"{scratch}/marks").collect())
    assert plain == ["first", "﻿second"]


@pytest.mark.parametrize("at_once", [1, 7, 10_000])
def test_pairs_add_up_whatever_is_held_at_once(monkeypatch, at_once):
    monkeypatch.setattr(related, "_PAIRS_AT_ONCE", at_once)
    draw = np.random.default_rng(4)
    row, column, many = np.sort(draw.integers(0, 9, 40)), draw.integers(0, 12, 50), draw.integers(0, 8, 40)
    first, there, back = draw.integers(0, 42, 40), draw.random(40), draw.random(50)
    wanted = defaultdict(float)
    for i in range(40):
        for j in range(first[i], first[i] + many[i]):
            wanted[row[i] * (column.max() + 1) + column[j]] += there[i] * back[j]
    found = list(related._added_up(row, column, first, many, there, back))
    pairs = np.concatenate([pair for pair, _ in found])
    assert len(pairs) == len(wanted)
    assert dict(zip(pairs, np.concatenate([score for _, score in found]))) == pytest.approx(wanted)
