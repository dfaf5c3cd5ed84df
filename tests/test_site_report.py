"""The site report after several deliveries, stopped runs and runs without news. All lines are made up."""

from __future__ import annotations

import gzip
import os

import pytest

from logloom.plans import site_report


def visit(day, uri, uid):
    return "\t".join([uri, "192.0.2.1", f"2026-03-0{day}T00:00:00", uid, "GET", "200", "1", "-", "agent", "s", "t"]) + "\n"


def test_report_counts_every_file_once(spark, scratch, monkeypatch):
    incoming, store = f"{scratch}/in", f"{scratch}/store"
    rows = lambda: sorted((str(r.day), r.uri, r.views, r.visitors) for r in site_report.site_report(spark, store).collect())
    os.mkdir(incoming)
    with open(f"{incoming}/one{{1}}[a].log", "w") as file:
        file.write(visit(2, "/", "a") + visit(2, "/", "b") + "short\tline\n")
    assert site_report.update_site_report(spark, incoming, store) == 1
    first = rows()
    assert first == [("2026-03-02", "/", 2, 2)]
    assert site_report.update_site_report(spark, incoming, store) == 0 and rows() == first
    with gzip.open(f"{incoming}/two.log.gz", "wt") as file:
        file.write(visit(2, "/", "a") + visit(3, "/", "a") + visit(2, "/", "c").replace("2026-03-02T", "on "))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(site_report, "write_version", stop)
        site_report.update_site_report(spark, incoming, store)
    assert rows() == first
    assert site_report.update_site_report(spark, incoming, store) == 1
    assert rows() == [("2026-03-02", "/", 3, 2), ("2026-03-03", "/", 1, 1), ("None", "/", 1, 1)]
