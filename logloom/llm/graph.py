"""Linking similar items without comparing all pairs of a group, and connected components.

Everything stays in tables: no links, groups or components are gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.staging import drop, scratch, stage

MOST_PARTS = 4
MEMBERS_PER_PART = 4_000_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked item with its smallest reachable item.

    Alternates the large-star and small-star steps, which hang every item on smaller and smaller
    neighbours until each component is one star. Null ends are ignored.
    """
    edges = stage(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u <> v")
        .distinct(),
        "edges",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        both = edges.union(edges.select("v", "u"))
        stars = stage(both.groupBy("u").agg(F.min("v").alias("low")), "stars")
        large = stage(
            both.where("v > u").join(stars, "u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct(),
            "edges",
        )
        # No item has many smaller neighbours now, so this join needs no splitting.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        old, edges = edges, stage(small.union(low).distinct(), "edges")
        drop(old, stars, large)
    return edges.select(F.col("u").alias("item"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def in_parts(df: DataFrame, key: Column, rows: int, work: Callable[[DataFrame, Column], DataFrame], name: str) -> list[DataFrame]:
    """Tables of what ``work`` makes of the staged table ``df``, taken in 1, 2 or ``MOST_PARTS`` parts by the number ``key``.

    There are more parts when one would have over ``rows`` rows. The shuffle files of a part are deleted
    before the next, so only those of one take disk at a time. ``work`` gets the rows of a part and a
    condition on ``key`` that other tables can be cut by.
    """
    count, parts = df.count(), 1
    while parts < MOST_PARTS and count > parts * rows:
        parts *= 2
    done = []
    for part in range(parts):
        chosen = F.pmod(key, F.lit(parts)) == part
        with scratch():
            done.append(stage(work(df.where(chosen) if parts > 1 else df, chosen), name, keep=True))
    return done


def by_bucket(members: DataFrame) -> DataFrame:
    """``members`` for ``link_in_buckets``, made once and written so that it can take them in parts."""
    part = F.pmod(F.xxhash64("bucket"), F.lit(MOST_PARTS)).cast("int").alias("part")
    return stage(members.select("*", part), "members", keep=True, by="part")


def link_in_buckets(
    members: DataFrame,
    order: list[str],
    fits: Callable[[str, str], Column],
    check: Callable[[DataFrame], DataFrame],
    details: DataFrame | None = None,
) -> DataFrame:
    """Components of items that share a bucket and pass ``check``, as ``components`` returns them.

    ``members`` comes from ``by_bucket``, has ``bucket``, ``item`` and further columns, and is deleted
    once it is no longer needed. ``fits(x, y)`` is a condition on two members, given as column
    prefixes, which every true pair meets in one of its buckets.
    ``check`` gets pairs (a, b) and returns those that are truly similar. ``details`` has one row
    per ``item`` with more columns for ``fits``; it joins only members that share their bucket.

    First every member is compared with its bucket's hub, the one that is first by ``order``.
    Then only pairs in different components remain, and each has a member outside its hub's
    component; these are compared as well. So no link between components is lost, and a group
    of copies costs as many comparisons as it has members, not as it has pairs.
    """
    extra = [c for c in members.columns if c not in ("bucket", "item", "part")]
    parts = in_parts(members, F.col("part"), MEMBERS_PER_PART, lambda part, _: _with_hubs(part.drop("part"), order, extra, details), "members")
    drop(members)
    shared = reduce(DataFrame.union, parts)
    if details is not None:
        extra += [c for c in details.columns if c != "item"]

    def pairs(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()

    own = shared.select(F.struct("item", *extra).alias("x"), F.col("hub").alias("y"))
    with scratch():
        links = stage(check(pairs(own.where((F.col("x.item") != F.col("y.item")) & fits("x", "y")), "x.item", "y.item")), "links", keep=True)
    with scratch():
        labels = stage(components(links), "labels", keep=True)

    def labelled(df: DataFrame, item: str, name: str) -> DataFrame:
        label = labels.select(F.col("item").alias("_item"), F.col("component").alias("_component"))
        joined = df.join(label, F.col(item) == F.col("_item"), "left")
        return joined.withColumn(name, F.coalesce("_component", item)).drop("_item", "_component")

    with scratch():
        with scratch():
            with scratch():
                known = labelled(labelled(shared.withColumn("hub_item", F.col("hub.item")), "item", "component"), "hub_item", "hub_component")
                known = stage(known.drop("hub"), "members", keep=True)
            drop(*parts)
            outside = known.where("component <> hub_component").select("bucket", F.struct("item", "component", *extra).alias("x"))
            mixed = outside.select("bucket").distinct()
            everyone = known.join(mixed, "bucket", "left_semi").select(F.col("bucket").alias("other"), F.struct("item", "component", *extra).alias("y"))
            outside, everyone = stage(outside, "outside", keep=True), stage(everyone, "everyone", keep=True)
        rest = outside.join(
            everyone, (F.col("bucket") == F.col("other")) & (F.col("x.component") != F.col("y.component")) & fits("x", "y")
        )
        rest = pairs(rest, "x.item", "y.item").join(links, ["a", "b"], "left_anti")
        more = stage(check(rest), "links", keep=True)
    if more.isEmpty():
        return labels
    # The components found so far are stars, which takes fewer steps than starting from all links.
    return components(labels.select(F.col("item").alias("a"), F.col("component").alias("b")).union(more))


def _with_hubs(members: DataFrame, order: list[str], extra: list[str], details: DataFrame | None) -> DataFrame:
    """The members that share their bucket, each with its hub and both with their ``details``."""
    hub = F.min(F.struct(*order, *[c for c in ["item", *extra] if c not in order])).alias("hub")
    hubs = members.groupBy("bucket").agg(hub, F.min("item").alias("low"), F.max("item").alias("high"))
    with scratch():
        hubs = stage(hubs.where("low <> high").select("bucket", "hub"), "hubs", keep=True)
    shared = members.join(hubs, "bucket").distinct()
    if details is not None:
        more = [c for c in details.columns if c != "item"]
        of_hub = details.select(F.col("item").alias("_item"), *[F.col(c).alias(f"_{c}") for c in more])
        shared = shared.join(details, "item").join(of_hub, F.col("hub.item") == F.col("_item"))
        shared = shared.withColumn("hub", F.struct("hub.*", *[F.col(f"_{c}").alias(c) for c in more]))
        shared = shared.drop(*of_hub.columns)
    return shared
