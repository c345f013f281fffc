"""Dataset manifest, address filter and collocations against brute-force versions, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import collocations, dataset_manifest, url_filter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, digest string"
ODD = [None, "", "a b", "é ñ 名前\n", "x" * 200_000, "a\n\nb", "same", "same"]


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [row[0], row[3], row[2], row[4], row[1]]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]):
    """The root, and for each leaf the siblings (left, right) on every level."""
    steps, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for at in range(0, len(digests), 3):
            run = digests[at:at + 3]
            for i in range(len(run)):
                for one in groups[at + i]:
                    steps[one].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha("".join(run)))
            joined.append(sum(groups[at:at + 3], []))
        digests, groups = above, joined
    return digests[0], steps


def audited(rows, presented):
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, leaf(row), row[0], presented(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([r[2] for r in sorted(sources[name])]) for name in names]
    root, over = tree([t[0] for t in trees])
    for name, (subroot, steps), up in zip(names, trees, over):
        for (*_, own, doc_id, shown), path in zip(sorted(sources[name]), steps):
            folded = shown
            for left, right in path + up:
                folded = sha(left + folded + right)
            yield doc_id, own, subroot, root, sha("".join(a + b for a, b in path + up)), folded, folded == root


@pytest.mark.parametrize("levels", [6, 2, 1])
def test_manifest_equals_a_plain_tree(spark, levels):
    rng = random.Random(1)
    sources = [None, "", "s", "ß", "a"] + ["big"] * 20
    rows = [(i if i % 50 else None, ODD[i % len(ODD)] if i < 40 else f"text {i}\n", rng.choice([None, "en"]), rng.choice(sources), i % 7 or None, "x")
            for i in range(120)]
    rows += rows[:3]                                    # repeated rows
    shown = lambda row: leaf((row[0], row[1].replace("\n", ""), *row[2:])) if row[1] and row[0] and row[0] % 2 else leaf(row)
    text = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = dataset_manifest.audit(spark.createDataFrame(rows, DOCUMENTS).repartition(5), dataset_manifest.leaf_digest(text=text), levels).collect()
    assert Counter(map(tuple, found)) == Counter(audited(rows, shown))
    assert 0 < sum(r.verified for r in found) < len(found)


def test_manifest_of_few_rows(spark):
    assert dataset_manifest.audit(spark.createDataFrame([], DOCUMENTS)).isEmpty()
    for rows in ([(1, "x", None, "s", 1, "")], [(1, "x", None, "s", 1, ""), (1, "x", None, None, 1, "")]):
        found = dataset_manifest.audit(spark.createDataFrame(rows, DOCUMENTS)).collect()
        assert Counter(map(tuple, found)) == Counter(audited(rows, leaf))


def test_segmentation_equals_trying_every_cut():
    costs = {w: -math.log(p) for w, p in {"free": 1e-3, "casino": 1e-5, "bonus": 1e-5, "no": 1e-2, "us": 1e-2, "in": 1e-2, "cas": 1e-6}.items()}
    cost = lambda words: sum(costs.get(w, url_filter.unknown_cost(len(w))) for w in words)
    for name in ("freecasino", "casinobonus", "nous", "qfreeq", "x", "inusno"):
        cuts = [c for n in range(len(name)) for c in combinations(range(1, len(name)), n)]
        every = [[name[a:b] for a, b in zip((0, *cut), (*cut, len(name)))] for cut in cuts]
        found = url_filter.segment(name, costs)
        assert "".join(found) == name and math.isclose(cost(found), min(map(cost, every)))
    assert url_filter.segment("freecasinobonus", costs) == ["free", "casino", "bonus"]
    assert url_filter.segment("", costs) == [] and url_filter.segment("q" * 5000, costs) == ["q" * 5000]


def test_rules_and_words(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    # made-up addresses
    want = {
        "http://Example.COM/en/1?x=/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/#/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "https://grandcasinobonus.org/": ("grandcasinobonus.org", "/", None, "block"),
        "https://essex.org/university-library": ("essex.org", "/university-library", None, "allow"),
        "https://xn.org/poker/jackpot": ("xn.org", "/poker/jackpot", None, "block"),
        "casino.org/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a://b://c/é?": ("b:", "//c/é", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "<casino>essex in the grand news</casino>", "") for i, url in enumerate(want)],
                                  "page_id long, url string, html string, verdict string")
    found = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(want.values())
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()


def test_held_out_names():
    """Words of either kind, run together with unseen ones, are told apart by the words that remain."""
    rng = random.Random(2)
    bad, good = ([w for w in words if len(w) > 3 and w not in other] for words, other in (
        (url_filter.UNWANTED, url_filter.ORDINARY), (url_filter.ORDINARY, url_filter.UNWANTED)))
    evidence = url_filter.word_evidence(url_filter.UNWANTED, url_filter.ORDINARY)
    costs = dict.fromkeys(evidence, -math.log(1e-5))
    right = 0
    for i in range(400):
        name = "".join(rng.sample(bad if i % 2 else good, 2)) + "qz"
        right += (sum(evidence.get(w, 0.0) for w in url_filter.segment(name, costs)) > 0) == bool(i % 2)
    assert right >= 360


def brute_collocations(rows, least=10, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(len(o) == 3 and b >= least and phrase in (o[:2], o[1:]) and 100 * b >= 50 * a for o, b in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n[lang], -score


def test_phrases_are_counted_alike_in_small_steps(monkeypatch):
    rng = random.Random(4)
    batch = pa.RecordBatch.from_pydict({"lang": [rng.choice("ab") for _ in range(60)], "text": [
        "".join(rng.choice(["x ", "yy  ", "z. ", "zz\t", "é,"]) for _ in range(rng.randint(0, 80))) for _ in range(60)]})

    def counts():
        total = Counter()
        for lang, words, keys, n in collocations._counted([batch]):
            for *numbers, many in zip(*collocations._numbers(keys), n):
                total[lang, tuple(words[int(i)] for i in numbers if i)] += int(many)
        return total

    whole = counts()
    for name, value in (("GATHERED", 7), ("HELD", 40), ("SLICE", 16)):
        monkeypatch.setattr(collocations, name, value)
    assert counts() == whole and len(whole) > 50


@pytest.mark.parametrize("shards", [3, 1, 10])
def test_collocations_equal_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(collocations, "SHARDS", shards)
    rng = random.Random(3)
    words = ["New", "york", "city", "new", "é", "名前", "a", "b", "c", "\x00", "'s"]
    rows = [(rng.choice([None, "en", "und", "de"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","])
                                                            for _ in range(rng.randint(0, 40)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " . ,"), ("fr", "one two three")] + [("en", "tie one tie two " * 30)] * 3
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(6)
    found = [tuple(r) for r in collocations.find_collocations(table, top=50).collect()]
    assert sorted(found) == sorted(brute_collocations(rows, top=50)) and len(found) > 60
    assert collocations.find_collocations(table.limit(0)).isEmpty()


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000
    counts = [("en", 0, "", 9 * big), ("en", 1, "a", 2 * big), ("en", 1, "b", big + 7), ("en", 2, "a b", big)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, size int, phrase string, n long"))
    (row,) = collocations.find_collocations(spark.createDataFrame([("en", "")], "lang string, text string")).collect()
    assert row.score == 1_000_000 * big * big // (2 * big * (big + 7))
