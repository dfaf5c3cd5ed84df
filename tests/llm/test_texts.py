"""Operators on single texts: round trips, brute force and held-out accuracy. All texts are made up."""

from __future__ import annotations

import os
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import decontaminate, language, packing, pseudo_likelihood, quality, queries, toxicity
from logloom.llm.tokens import slices, words

ODD = [(900, None), (901, ""), (902, "12 !?"), (903, "a" * 50_000), (904, "x"), (904, "x")]
SCHEMA = "doc_id bigint, text string, score string, label string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "s", "l") for i, t in rows], SCHEMA)


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(1)
    parts = ["the", "Été", "it's", "naïve ", "\n\n", "  ", "\t", "42", "...", "日本", "<|endoftext|>", " ", "🙂", "can't", "A-b"]
    rows = [(i, "".join(draw.choice(parts) + draw.choice([" ", " ", "", "\n"]) for _ in range(draw.randrange(900)))) for i in range(60)]
    encoder = Tokenizer.from_file(path)
    encoder.encode_special_tokens = True
    pieces = packing.pack(frame(spark, rows + ODD[:4]).repartition(2), path, size=256).collect()
    got, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4")
        assert len(ids) == p.length
        got[p.doc_id].append((p.start, ids.tolist(), p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in rows + ODD[:4]:
        ids = [x for _, own, _ in sorted(got[i]) for x in own]
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert {total for _, _, total in got[i]} == {len(ids)}
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[n for _, n in own[:-1]]]).tolist()
    gaps = [256 - sum(n for _, n in own) for own in windows.values()]
    assert min(gaps) >= 0 and sum(g > 0 for g in gaps) <= 2


def test_placement_adds_the_smallest_sum_of_squares():
    packer, draw = packing.SquareSumPacker(32), random.Random(2)
    for _ in range(400):
        length, before = draw.randrange(1, 32), packer.levels.copy()
        costs = {}
        for level in range(32 - length + 1):
            if level and not before[level]:
                continue
            after = before.copy()
            after[level] -= bool(level)
            after[level + length] += level + length < 32
            costs[level] = (after**2).sum()
        assert costs[packer.place(length)] == min(costs.values())
        packer.add((0, 0, np.ones(length, np.uint32), length))


def edits(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_bit_parallel_distance_matches_the_plain_one():
    draw = random.Random(3)
    for _ in range(200):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(1, n))) for n in (70, 120))
        assert decontaminate.search_distance(a, b) == edits(a, b)


def test_edited_items_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly brew a potion at night"
    edited = item.replace("quick", "quack").replace("seven", "sevn").upper().replace(" ", ",  ")
    rows = [(1, f"before {item} after"), (2, f"before; {edited}"), (3, item[:60]), (4, "nothing here"), (1, item), *ODD]
    items = spark.createDataFrame([(7, item), (8, None), (9, "?!"), (None, "x")], "item_id bigint, text string")
    found = decontaminate.leaked_items(frame(spark, rows), items).collect()
    assert {tuple(r) for r in found} == {(1, 7, 0), (2, 7, 2)}
    left = decontaminate.without_leaks(frame(spark, rows), items)
    assert {r.doc_id for r in left.collect()} == {3, 4, 900, 901, 902, 903, 904}
    assert decontaminate.leaked_items(frame(spark, rows), items.limit(0)).count() == 0


def test_codewords_lie_apart():
    for count in (2, 4, 7, 12):
        words = language.codewords(count)
        apart = [(a != b).sum() for i, a in enumerate(words) for b in words[:i]]
        assert min(apart) >= max(1, words.shape[1] // 4)


def test_decoding_finds_the_codeword_with_the_smallest_loss():
    draw = np.random.default_rng(3)
    words = language.codewords(6)
    trust = draw.random(words.shape[1])
    codes = language.Codes(list("abcdef"), words, trust / trust.sum(), np.zeros((1, 1)))
    margins = draw.normal(size=(200, words.shape[1]))
    best, score, unsure = language.decode(margins, codes)
    for own, found, sure in zip(margins, best, ~unsure):
        loss = [sum(t * math.log1p(math.exp(-m * bit)) for t, m, bit in zip(codes.trust, own, word)) for word in words]
        assert found == int(np.argmin(loss))
        assert not sure or sorted(loss)[1] - min(loss) > 1e-3
    assert ((score > 0) & (score <= 1)).all() and 0 < unsure.sum() < len(best)


def test_a_rare_language_is_learned(spark):
    # Made-up languages: words over letters of their own.
    draw = random.Random(12)
    say = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(60))
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, say(letters[lang]), lang) for i, lang in enumerate(["aa"] * 900 + ["bb"] * 600 + ["cc"] * 3)]
    rows += [(5000, say("abcde"), "aa")] * 300
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    codes = language.learn(docs, train_rows=90)
    assert codes.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(i, say(own), lang) for i, (lang, own) in enumerate(letters.items())], "doc_id int, text string, lang string")
    assert {list(letters)[r.doc_id]: r.lang_pred for r in language.identify(new, codes).collect()} == {lang: lang for lang in letters}
    assert language.learn(docs, train_rows=2).languages == ["aa", "bb"]


def held_out(spark, folder, query, check):
    docs = {r.doc_id: r for r in query(spark, folder).collect()}
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(docs) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 for r in docs.values())
    own = [(docs[i], labels[i]) for i in labels if docs[i].held_out]
    return sum(check(d, l) for d, l in own) / len(own)


def test_languages_of_held_out_documents(spark, sf001):
    rows = queries.document_languages(spark, sf001).collect()
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    own = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert sum(r.lang_pred == lang[r.doc_id] for r in own) / len(own) > 0.97


def test_quality_and_toxicity_of_held_out_documents(spark, sf001):
    assert held_out(spark, sf001, queries.document_quality, lambda d, l: d.predicted == l.quality) > 0.95
    assert held_out(spark, sf001, queries.document_toxicity, lambda d, l: d.predicted == l.toxic) > 0.9


def test_odd_texts_and_no_labels(spark):
    docs = frame(spark, ODD)
    codes = language.learn(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r.lang_pred for r in language.identify(docs, codes).collect()} == {"und"}
    codes = language.learn(docs.selectExpr("doc_id", "text", "'en' lang"))
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, codes).collect()} == {900: "und", 901: "und", 902: "und", 903: "en", 904: "en"}
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert len(quality.rate(docs, quality.learn(docs, none)).collect()) == len(ODD)
    assert len(toxicity.rate(docs, toxicity.learn(docs, none)).collect()) == len(ODD)
    scores = pseudo_likelihood.score(docs, pseudo_likelihood.learn(docs)).collect()
    assert {r.doc_id: r.words for r in scores} == {900: 0, 901: 0, 902: 2, 903: 1, 904: 1}
    assert all((r.per_word is None) == (r.words == 0) for r in scores)


def test_misspelled_and_quoted_terms():
    trie = toxicity.Trie(["blockhead", "dunce"])
    assert trie.exact("dunce") == 1 and trie.exact("dun") is None
    for word in ("blokhead", "blockheads", "blcokhead", "blockhaed", "b1ockhead", "lockhead", "blockhea"):
        assert trie.one_edit(word) == 0, word
    assert trie.one_edit("blokheads") is None and trie.one_edit("dance") == 1 and trie.one_edit("once") is None
    import pyarrow as pa

    from logloom.llm.tokens import slices

    lexicon = toxicity.Lexicon(["blockhead"], [5.0], [True], (-3.0, 2.0, 0.5))
    texts = pa.array(["you BLOCKHEAD", 'he said "blockhead" once', "you blokhead", "nothing", None])
    score = [toxicity._score(toxicity._evidence(lexicon, toxicity.Matcher(lexicon), p), lexicon.coefficients) for p in slices(texts)][0]
    assert score[0] > score[2] > score[1] > score[3] == score[4]


def within_one_edit(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) < 2 or differ == [differ[0], differ[0] + 1] and a[differ[0]] + a[differ[1]] == b[differ[1]] + b[differ[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_terms_one_edit_away_equal_comparing_all():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.randrange(1, 8)))
    terms = sorted({word() for _ in range(60)}, key=lambda _: draw.random())
    trie = toxicity.Trie(terms)
    for asked in {word() for _ in range(1500)}:
        assert trie.one_edit(asked) == next((i for i, term in enumerate(terms) if within_one_edit(asked, term)), None), asked


def test_only_words_inside_a_quotation_are_quoted():
    # Made-up insults, quoted and meant.
    quoted = ['a "blockhead" b', 'a "you blockhead", b', "„blockhead“.", "« blockhead »", '("blockhead")', "“a” “blockhead”"]
    meant = ['"Good morning." You blockhead! "Goodbye."', "blockhead", '"blockhead', 'blockhead"', "„a“ blockhead „b“"]
    for text in quoted + meant:
        at = text.index("blockhead")
        assert toxicity._in_quotation(text, at, at + 9) == (text in quoted), text


def test_harmless_neighbours_leave_misspellings_of_a_term_findable(spark):
    draw = random.Random(6)
    plain = ["".join(draw.choice("klmnop") for _ in range(8)) for _ in range(300)]
    rows = [(i, " ".join([*draw.sample(plain, 20), "dunce" if i % 4 == 0 else "dance"])) for i in range(400)]
    rows.append((401, " ".join([*draw.sample(plain, 20), 'they quoted "duncce" once'])))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    lexicon = toxicity.learn(frame(spark, rows), labels)
    matcher, term = toxicity.Matcher(lexicon), lexicon.terms.index("dunce")
    assert matcher.look_up("dance") is None
    assert matcher.look_up("dunce") == (term, False)
    assert matcher.look_up("dunc3") == matcher.look_up("duncce") == (term, True)


def test_likelihood_prefers_learned_order(spark):
    draw = random.Random(4)
    chain = {w: draw.sample("abcdefghijkl", 1)[0] * 3 for w in [c * 3 for c in "abcdefghijkl"]}
    text = ["aaa"]
    for _ in range(400):
        text.append(chain[text[-1]] if draw.random() < 0.9 else draw.choice(list(chain)))
    shuffled = draw.sample(text, len(text))
    docs = [(i, " ".join(text)) for i in range(1, 400)]
    model = pseudo_likelihood.learn(frame(spark, docs))
    found = {r.doc_id: r.per_word for r in pseudo_likelihood.score(frame(spark, [(1, " ".join(text)), (2, " ".join(shuffled))]), model).collect()}
    assert found[1] > found[2]


def test_likelihood_equals_a_direct_calculation(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randrange(1, 60))) for _ in range(80)]
    docs = frame(spark, [(i // 2, text) for i, text in enumerate(texts)] + [(None, texts[0]), *ODD])
    hashes = lambda text: [int(h) for part in slices(pa.array([text])) for h in words(part).hash]
    counts = Counter(h for text in [*texts, texts[0], *[t for _, t in ODD if t]] for h in hashes(text))
    model = pseudo_likelihood.learn(docs, held=20)
    known, network = model.known, pseudo_likelihood.Network(model.flat)
    assert 0 < len(known.keys) <= 20 and model.other_counts is not None
    place = {int(key): i for i, key in enumerate(known.keys)}
    # Hashes count as signed where they choose a class.
    tail = lambda h: (h - (h >> 63 << 64)) % pseudo_likelihood.RARE_CLASSES
    rare = Counter()
    for h, n in counts.items():
        rare[tail(h)] += n * (h not in place)

    def likelihood(text):
        found, total = hashes(text), 0.0
        row = [known.rows[place[h]] if h in place else pseudo_likelihood.KNOWN_WORDS + tail(h) for h in found]
        for i, h in enumerate(found):
            hidden = network.bend[0].astype(float)
            for side, weights in zip(pseudo_likelihood.SIDES, network.sides):
                hidden = hidden + network.table[row[i + side] if 0 <= i + side < len(row) else -1] @ weights
            out = np.tanh(hidden) @ network.out + network.base[0]
            kind = known.classes[place[h]] if h in place else pseudo_likelihood.KNOWN_CLASSES + tail(h)
            share = known.shares[place[h]] if h in place else math.log(max(counts[h], 1) / (rare[tail(h)] + 1))
            total += out[kind] - math.log(np.exp(out).sum()) + share
        return len(found), total

    asked = [texts[3], texts[4], "never seen before", texts[3], ""]
    scores = pseudo_likelihood.score(frame(spark, [(i % 3, text) for i, text in enumerate(asked)]), model).collect()
    found = sorted((r.doc_id, r.words, r.log_likelihood) for r in scores)
    for (doc_id, many, total), wanted in zip(found, sorted((i % 3, *likelihood(text)) for i, text in enumerate(asked)), strict=True):
        assert (doc_id, many) == wanted[:2] and total == pytest.approx(wanted[2], abs=1e-3)


@pytest.mark.parametrize("scale", [1, 400])
def test_gradient_steps_equal_a_direct_calculation(scale):
    draw = np.random.default_rng(6)
    network = pseudo_likelihood.Network()
    network.out *= scale
    table, sides, bend, out, base = (part.astype(float) for part in (network.table, network.sides, network.bend, network.out, network.base))
    near, wanted = draw.integers(0, 50, (300, len(pseudo_likelihood.SIDES))), draw.integers(0, pseudo_likelihood.CLASSES, 300)
    network.train(near, wanted, rate=0.3)
    for rows, right in ((near[:256], wanted[:256]), (near[256:], wanted[256:])):
        hidden = np.tanh(sum(table[rows[:, i]] @ side for i, side in enumerate(sides)) + bend)
        chance = np.exp(hidden @ out + base - (hidden @ out + base).max(1, keepdims=True))
        miss = 0.3 / len(right) * (chance / chance.sum(1, keepdims=True) - np.eye(pseudo_likelihood.CLASSES)[right])
        back = miss @ out.T * (1 - hidden**2)
        steps = [(rows[:, i], 16 * back @ side.T, table[rows[:, i]].T @ back) for i, side in enumerate(sides)]
        out, base, bend = out - hidden.T @ miss, base - miss.sum(0), bend - back.sum(0)
        sides = sides - np.stack([step[2] for step in steps])
        for row, step, _ in steps:
            np.subtract.at(table, row, step)
    for found, right in zip((network.table, network.sides, network.bend, network.out, network.base), (table, sides, bend, out, base)):
        assert np.allclose(found, right, rtol=1e-3, atol=1e-4 * scale)


def test_every_word_is_trained_on_once():
    turns = [pseudo_likelihood._targets(1000, 3, turn) for turn in range(pseudo_likelihood.ROUNDS)]
    assert sorted(np.concatenate(turns)) == list(range(1000))
