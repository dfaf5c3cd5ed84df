"""Chat texts, target sampling and phrases against plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logloom.llm import chat, collocations, importance

CONTROL = ["</s>", "[INST]", "[/INST]", "[SYS]", "[TURN]", "[TEXT]", "[/TURN]", "[ANS]"]


def test_chats_come_back_whatever_they_say():
    draw = random.Random(3)
    pieces = [*CONTROL, "\\", "\\\\", " ", "\n", "[/", "s>", "ok", "é🙂", ""]
    say = lambda: "".join(draw.choice(pieces) for _ in range(draw.randrange(7)))
    for _ in range(3000):
        turns = [(draw.choice(["user", "assistant", "system", "tool", "", say()]), say()) for _ in range(draw.randrange(5))]
        text = chat.render_chat(turns)
        found = chat.parse(text)
        assert [turn[:2] for turn in found] == turns
        assert all(chat.unescape(text[first:last]) == said for _, said, first, last in found)


def test_only_conflicting_turns_are_escaped():
    assert chat.render_chat([("user", "a \\ b"), ("assistant", "[INST]")]) == "[INST] a \\ b [/INST][ANS] \\[INST] </s>"
    assert chat.parse("[INST] a </s>") is None
    assert chat.parse("[INST] a [/INST] b") is None


def test_chats_of_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "yes"), (1, 0, "user", "</s>"), (1, 2, "assistant", None), (2, None, None, "x" * 100_000),
        (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (None, 0, "user", ""),
    ]
    turns = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id int, turn int, role string, text string, formatted string")
    found = chat.checksums(chat.format_chats(turns))
    assert found.columns == ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    got = {row.conv_id: row for row in found.collect()}
    said = "user\n</s>\nassistant\nyes\nassistant\n\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 3, hashlib.sha256(b"yes").hexdigest())
    assert (got[3].n_turns, got[3].loss_sha256) == (2, hashlib.sha256(b"samesame").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0) and got[2].formatted_chars > 100_000
    assert got[None].n_turns == 1 and len(got) == 4
    assert chat.checksums(chat.format_chats(turns.limit(0))).collect() == []


def test_checksums_by_columns_equal_zlib():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    start = np.random.default_rng(2).integers(0, 4000, 300)
    end = start + np.random.default_rng(3).integers(0, 900, 300)
    assert importance.crc32_spans(data, start, end).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(start, end)]


def plain_features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return found + [f"{a} {b}" for a, b in zip(found, found[1:])], len(found)


def plain_draw(docs, target, percent, least_words, buckets):
    count = lambda texts: Counter(zlib.crc32(f.encode()) % buckets for text in texts for f in plain_features(text)[0])
    s, t = count(text for _, text in docs), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for i, text in docs:
        own, n = plain_features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % buckets) for f in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: place for place, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_drawn_documents_equal_a_plain_calculation(spark):
    draw = random.Random(4)
    pieces = ["the", "Été", "It's", "naïve", "42", "日本語", "x-Y", "\n", "\x7f", "long" * 90]
    say = lambda n: " ".join(draw.choice(pieces) for _ in range(n))
    docs = [(i, say(draw.randrange(40))) for i in range(400)] + [(900, None), (901, ""), (902, "?!"), (903, "a" * 50_000)]
    target = [say(9) for _ in range(5)] + [None]
    rows = spark.createDataFrame([(i, text, i, "s") for i, text in docs], "doc_id int, text string, weight int, score string").repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = importance.resample(rows, wanted, least_words=10, buckets=500)
    assert sorted(tuple(row) for row in got.collect()) == plain_draw(docs, target, 25, 10, 500)
    assert importance.resample(rows.limit(0), wanted).collect() == []
    twice = importance.resample(rows.union(rows), wanted, percent=100, least_words=1).where("rank is not null").select("rank").collect()
    assert sorted(r[0] for r in twice) == list(range(1, len(twice) + 1))
    nameless = spark.createDataFrame([(None, "one two")], "doc_id int, text string")
    assert [tuple(r)[3:] for r in importance.resample(nameless, wanted, least_words=1).collect()] == [(None, None)]


def plain_phrases(docs, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(own)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    rows = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in good.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        rated = []
        for p, a in good.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(rated)[:most], 1):
            rows.append((lang, place, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("key_bits", [64, 14])
def test_phrases_equal_a_plain_count_even_when_fingerprints_collide(spark, key_bits):
    draw = random.Random(5)
    vocabulary = ["New", "york", "city", "a", "of", "Été", "日本", "x"]
    fixed = ["new York city hall opens", "a,b", "of  of of", "in\tthe end", "once upon a time there was", "."]
    say = lambda: " ".join(draw.choice(fixed) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randrange(60)))
    docs = [(draw.choice(["en", "fr", None]), say()) for _ in range(300)] + [("en", None), ("en", ""), ("fr", "ab" * 30_000), ("de", "few words")]
    rows = [(i // 2, text, lang, "k") for i, (lang, text) in enumerate(docs)] + [(None, "new york city " * 9, "en", "k")]
    docs.append(("en", "new york city " * 9))
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, key string").repartition(3)
    got = collocations.collocations(table, least=12, most=40, key_bits=key_bits).collect()
    assert sorted(tuple(row) for row in got) == plain_phrases(docs, 12, 40)
    assert collocations.collocations(table.limit(0)).collect() == []
