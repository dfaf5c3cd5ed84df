"""Keywords that lead to the same pages.

From a keyword, one of its clicks is followed to the page, and one of the page's clicks back to a
keyword. The chance of arriving at another keyword says how much alike the two are.

Scale notes. A page that everybody visits belongs to a large share of all keywords, and a row for
each pair of them would grow with the square. So keywords are dealt into groups, and each task gets
the clicks of two groups. It adds up all pairs between them in memory and returns only the best.
What is shuffled are clicks, as numbers, once per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import work_dir

# Scores that agree to so many decimals count as equal.
_DECIMALS = 12
_CLICKS_PER_GROUP = 1_000_000
_LEAST_GROUPS = 4
_PAIRS_AT_ONCE = 1 << 21


def similar_keywords(log: DataFrame, k: int = 10) -> DataFrame:
    """``keyword, place, similar_keyword, score``: the ``k`` keywords most likely reached by a shared page.

    Users count once per keyword and page. Searches without a URL are left out, and so are keywords
    that share no page. Equal scores go by the smaller keyword.
    """
    if k <= 0:
        raise ValueError(f"k must be positive, got {k}")
    clicks = _written(
        log.where("url <> ''").select("keyword", "url", "uid").distinct().groupBy("keyword", "url").agg(F.count(F.lit(1)).alias("users"))
    )
    # Numbered in order, so that the smaller keyword has the smaller number.
    words = _written(
        clicks.where("keyword is not null").groupBy("keyword").agg(F.sum("users").alias("word_users"))
        .orderBy("keyword").withColumn("word", F.monotonically_increasing_id())
    )
    pages = clicks.groupBy("url").agg(F.sum("users").alias("page_users"), F.count(F.lit(1)).alias("keywords"))
    pages = _written(pages.where("keywords > 1").withColumn("page", F.monotonically_increasing_id()))
    links = _written(clicks.join(pages, "url").join(words, "keyword").select(
        "word", "page", (F.col("users") / F.col("word_users")).alias("there"), (F.col("users") / F.col("page_users")).alias("back")
    ))

    groups = max(_LEAST_GROUPS, -(-links.count() // _CLICKS_PER_GROUP))
    own, other = F.pmod(F.xxhash64("word"), F.lit(groups)), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    dealt = links.select("*", own.alias("own"), other.alias("other"))
    sides = dealt.select((F.col("own") * groups + F.col("other")).alias("cell"), F.lit(True).alias("start"), "word", "page", F.col("there").alias("chance"))
    sides = sides.union(dealt.select(F.col("other") * groups + F.col("own"), F.lit(False), "word", "page", "back"))
    best = sides.groupBy("cell").applyInArrow(_best_pairs(k), "word long, similar long, score double")
    order = Window.partitionBy("word").orderBy(F.round("score", _DECIMALS).desc(), "similar")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    names = words.select("word", "keyword")
    return best.join(names, "word").join(names.toDF("similar", "similar_keyword"), "similar").select(
        "keyword", "place", "similar_keyword", "score"
    )


def _written(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "similar-keywords")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _best_pairs(k: int):
    """From the clicks of two groups of keywords, the ``k`` best of the second for each of the first."""

    def best(clicks: pa.Table) -> pa.Table:
        start, word, page, chance = (clicks.column(name).to_numpy() for name in ("start", "word", "page", "chance"))
        there, back = np.flatnonzero(start), np.flatnonzero(~start)
        there, back = there[np.argsort(word[there], kind="stable")], back[np.argsort(page[back], kind="stable")]
        froms, row = np.unique(word[there], return_inverse=True)
        tos, column = np.unique(word[back], return_inverse=True)
        first = np.searchsorted(page[back], page[there])
        many = np.searchsorted(page[back], page[there], "right") - first
        found = []
        for pair, score in _added_up(row, column, first, many, chance[there], chance[back]):
            i, j = np.divmod(pair, max(len(tos), 1))
            other = froms[i] != tos[j]
            i, j, score = i[other], j[other], score[other]
            order = np.lexsort((j, -np.round(score, _DECIMALS), i))
            i, j, score = i[order], j[order], score[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((froms[i[top]], tos[j[top]], score[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [word[:0], word[:0], chance[:0]]
        return pa.table(columns, ["word", "similar", "score"])

    return best


def _added_up(
    row: np.ndarray, column: np.ndarray, first: np.ndarray, many: np.ndarray, there: np.ndarray, back: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs, as row * columns + column, and their scores; all pairs of a row come together.

    Click ``i`` meets ``many[i]`` clicks back, from ``first[i]`` on.
    """
    width = int(column.max(initial=0)) + 1
    ends = np.cumsum(many)
    edges = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _PAIRS_AT_ONCE), "right"), len(many)))
    open_pair, open_score = np.zeros(0, np.int64), np.zeros(0)
    for begin, end in zip(np.append(0, edges[:-1]), edges):
        if begin == end:
            continue
        click = np.repeat(np.arange(begin, end), many[begin:end])
        met = np.arange(len(click)) + np.repeat(first[begin:end] - (ends[begin:end] - many[begin:end] - (ends[begin] - many[begin])), many[begin:end])
        pair = np.append(open_pair, row[click] * width + column[met])
        score = np.append(open_score, there[click] * back[met])
        low, cells = row[begin] * width, (row[end - 1] - row[begin] + 1) * width
        low = min(low, open_pair[0]) if len(open_pair) else low
        if cells + row[begin] * width - low <= 4 * len(pair):
            total = np.bincount(pair - low, score)
            pair = np.flatnonzero(total)
            pair, score = pair + low, total[pair]
        else:
            pair, back_to = np.unique(pair, return_inverse=True)
            score = np.bincount(back_to, score, minlength=len(pair))
        # The last row may go on.
        done = len(pair) if end == len(many) else np.searchsorted(pair, row[end - 1] * width)
        yield pair[:done], score[:done]
        open_pair, open_score = pair[done:], score[done:]
