"""Corpus jobs against brute-force versions, libraries and round trips, on small rows made up here."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import (components, decontamination, html_text, language_id, license_scan, ngram_join, source_mix, token_counts,
                          token_files, vector_search, web_archive)
from shoplens.session import new_work_dir

ODD = [None, "", " ", "x", "  a  b \n", "é ñ 名前 <s> <|endoftext|> x<|endoftext|>", "It's 12 o'clock, isn't it?\n\n\tYes.", "word " * 3000,
       "a" * 5000, "\x00 \r\n x"]
TABLE = "doc_id long, text string, lang string, source string, n_tokens int"


def documents(spark, rows):
    """Rows of (doc_id, text), with an extra column whose name an output also uses."""
    return spark.createDataFrame([(i, t, None, None, -1) for i, t in rows], TABLE)


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rows = [*enumerate(ODD), (3, "x")]
    found = token_counts.count_tokens(documents(spark, rows), model, limit=100).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 100) for i, t in rows]
    assert sorted(map(tuple, found)) == sorted(want)
    assert token_counts.count_tokens(documents(spark, []), model).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json")
    library, path = Tokenizer.from_file(file), new_work_dir(spark, "token-test")
    token_files.write_token_files(documents(spark, enumerate(ODD)).repartition(3), file, path)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = new_work_dir(spark, "token-test")
    token_files.write_token_files(documents(spark, []), file, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_encoder_keeps_few_words_and_right_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CACHED", 40)
    file, rng = vocabulary("byte_bpe_50k.json"), random.Random(7)
    library, encoder = Tokenizer.from_file(file), token_files.Encoder(file)
    parts = ["a", "Bé", "word", " ", " ", "\n", ",", ".", "'s", "12", "<|endoftext|>", "<", "\t", "名", "-", "²"]
    for _ in range(30):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20)]
        want = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
        assert len(encoder.words) <= 40 + len({c for t in texts for c in t.split(" ")})


@pytest.mark.parametrize("ids", [[], [5], [7] * 300, [2 ** 32 - 1, 0, 7], [*range(1000)], [1] * 200 + [2 ** 31]])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows, common = [], prose(rng, 60)
    for group in (1, 2, 5, 40):                         # near copies of one text, each with a changed word
        words = prose(rng, 120).split()
        for _ in range(group):
            copy = words[:]
            copy[rng.randrange(120)] = "changed"
            rows.append(" ".join(copy))
    rows += [f"{prose(rng, 60)} {common} {prose(rng, 20)}" for _ in range(30)]      # one passage in many texts
    rows += ["two words", "TWO  words", *ODD, rows[0], rows[0]]
    sets = {}
    for i, text in enumerate(rows):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[at:at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents(spark, enumerate(rows))).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    assert ngram_join.near_duplicates(documents(spark, [])).count() == 0


def test_pipeline_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(50)]
    changed = [*words[:25], "changed", *words[26:]]     # 41 of 51 five-word sequences are shared
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_decontamination_equals_brute_force(spark):
    rng = random.Random(5)
    items = [(1, prose(rng, 30)), (2, prose(rng, 12)), (2, "Short item"), (3, None), (4, "..."), (10, prose(rng, 30))]
    rows = [*ODD, *(f"{prose(rng, 20)} {items[0][1][:n]}. {prose(rng, 5)}" for n in (20, 60, 200)), f"{items[5][1].upper()} {items[1][1]}",
            "a short, ITEM", " ".join(reversed(items[0][1].split())), items[1][1], items[1][1]]
    split = lambda t: "".join(c if c in string.ascii_lowercase + string.digits or ord(c) > 127 else " " for c in
                              (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))).split(" ")
    windows = defaultdict(set)
    for item, text in items:
        words = [w for w in split(text) if w]
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at:at + 10])].add(item)
    want = []
    for i, text in enumerate(rows):
        words, hit, found = [w for w in split(text) if w], set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= of
        names = ",".join(sorted(map(str, found)))
        want.append((i, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    report = decontamination.find_contamination(documents(spark, enumerate(rows)), benchmark).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in report] == want
    assert report[-3].n_near_items == 1                 # the item's words in reverse order
    assert decontamination.find_contamination(documents(spark, []), benchmark).count() == 0


def test_pipeline_drops_only_texts_with_ten_words_of_an_item(spark):
    folder, item = new_work_dir(spark, "benchmark-test"), "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "of the"), (2, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = documents(spark, [(1, "the end of the text"), (2, f"before {item} after"), (3, item[:30])])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()) == [1, 3]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdefg", "bb": "gñéhijk", "cc": "lmnopqr"}
    rows = [(i, prose(rng, 30, letters[lang]), lang, "s", 0) for i, lang in enumerate([*letters] * 40)]
    rows += [(1000, None, "aa", None, 0), (1001, "12 !", "bb", None, 0), (1002, prose(rng, 9, "lmnopqr"), None, None, 0)]
    table = spark.createDataFrame(rows, TABLE)
    found = {r.doc_id: r for r in language_id.identify_languages(table).collect()}
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und", "und", "cc"] and found[1000].score == 0
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, *_ in rows[:120])
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    kept = language_id.keep_languages(table, language_id.train_prototypes(table))
    assert kept.columns == table.columns and kept.count() == 121
    assert {r.lang_pred for r in language_id.identify_languages(documents(spark, [(1, "abc")])).collect()} == {"und"}


def test_source_shares_follow_the_weights(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 10), None, None if i % 3 else "rare" if i % 30 == 0 else "big", 0) for i in range(6000)]
    table = spark.createDataFrame(rows, TABLE)
    mixed = source_mix.mix_sources(table)
    assert mixed.columns == table.columns
    shares = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    assert all(abs(n / sum(shares.values()) - 1 / 3) < 0.04 for n in shares.values()) and set(shares) == {None, "big", "rare"}
    copies = Counter(r.doc_id for r in mixed.where("source = 'rare'").collect())
    mean = {r.source: r.rate for r in source_mix.source_rates(table).collect()}["rare"]
    counts = [copies[i] for i in range(0, 6000, 30)]
    assert abs(np.mean(counts) - mean) < 0.1 * mean and 0.6 * mean < np.var(counts) < 1.5 * mean      # as Poisson has it
    assert {r.source for r in source_mix.mix_sources(table, {"big": 2.0, "absent": 1.0}).collect()} == {"big"}
    assert source_mix.mix_sources(documents(spark, [])).count() == 0


def test_licences_in_texts(spark):
    rng = random.Random(11)
    mit = license_scan.TEMPLATES["MIT"]
    rows = [*ODD, f"{prose(rng, 500)}\n{mit.replace(' ', chr(10)).upper()}\n{prose(rng, 500)}", "x. Licensed under the Apache License, Version 2.0.", mit[:200]]
    found = {r.doc_id: [one.license for one in r.licenses] for r in license_scan.scan_licenses(documents(spark, enumerate(rows))).collect()}
    n = len(ODD)
    assert found == {**{i: [] for i in range(n)}, n: ["MIT", "MIT-grant"], n + 1: ["Apache-2.0"], n + 2: ["MIT-grant"]}


@pytest.mark.parametrize("text, licence", [
    ("Licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("you can redistribute it under the terms of the GNU Affero General Public License as published by the\n# Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version", "AGPL-3.0"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"), ("Released under GPLv3", "GPL-3.0"),
    ("Licensed under the GPL", "GPL"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("Licensed under the MIT Licence", "MIT-notice"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"),
    ("licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC-BY-NC-ND-4.0"),
    ("Available under the 3-clause BSD license", "BSD-3-Clause"), ("He worked under MIT supervision", None)])
def test_licence_notices_name_their_version(text, licence):
    found = license_scan._scanner(0.8).scan(f"Some words. {text}. More words follow here")
    assert [one["license"] for one in found] == ([licence] if licence else [])


def test_full_licence_texts_are_told_apart():
    for name, text in license_scan.full_texts().items():
        best = license_scan._scanner(0.8).scan(f"Some words before. {text} And some after.")[0]
        assert best["license"] == name and best["score"] > 0.95


PAGE = """<body class="no-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div id=menu><a href=/>Home</a></div>
<div id="wrap"><main><article><header><h1>Title &amp; more</h1></header><p>First <a href=x>linked</a> para<br>graph&nbsp;one.<div class="ad-slot">Buy</div>
<ul><li>one<li>two</ul><form>Sign <input></form><p>Short.</p><section id="comments"><article><p>A reader says something long</p></article></section>
</article></main><aside>side</aside></div><footer>f</footer><script>var a="<p>x</p>";</script></body>"""
PAGE_TEXT = "Title & more\nFirst linked para graph one.\none\ntwo\nShort."


def test_main_text_of_pages(spark):
    plain = "<div><a href=1>A</a> <a href=2>B</a></div><div><h1>Head</h1><p>A long sentence, with a number of words.</p><p>Another long one.</p></div>"
    pages = [(0, "u", None), (1, "u", ""), (2, "u", PAGE), (3, "u", plain), (4, None, "text only"), (5, "u", "<article></article>"), (2, "u", PAGE)]
    found = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 7 and all(r.n_chars == len(r.text) for r in found)
    assert texts == {0: "", 1: "", 2: PAGE_TEXT, 3: "Head\nA long sentence, with a number of words.\nAnother long one.", 4: "text only", 5: ""}


ARTICLE = """<h1>Title</h1><p>A long first paragraph with many words in it.</p><section id="related-work"><h2 id="social-impact">Impact</h2>
<p>What others have written about it.</p></section><div id="related-posts">More posts</div><div class="share-buttons">Share</div>"""
ARTICLE_TEXT = "Title\nA long first paragraph with many words in it.\nImpact\nWhat others have written about it."


@pytest.mark.parametrize("page", [
    "<body><article>{}</article></body>", "<body><form id=aspnetForm><nav>Home</nav><article>{}</article></form></body>",
    "<body><form><div>{}</div></form><footer>f</footer></body>",
    "<body><article>{}<form>Your name <input></form></article><form>Search <input></form></body>"])
def test_main_text_keeps_named_sections_and_page_forms(page):
    assert html_text.main_text(page.format(ARTICLE)) == ARTICLE_TEXT


def test_archive_records_refer_to_their_response(spark):
    block = f"HTTP/1.1 200 OK\r\nServer: x\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{PAGE}".encode()
    rows = [("urn:uuid:1", "http://a/", "2026-09-01T00:00:00Z", block), (None, None, None, None)]
    found = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    assert len(found) == 4
    text, metadata = (next(r for r in found if r.source_id == "urn:uuid:1" and r.record_type == kind) for kind in ("conversion", "metadata"))
    headers, body = web_archive.read_record(bytes(text.record))
    assert body.decode() == PAGE_TEXT and headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-Target-URI"] == "http://a/"
    assert headers["WARC-Block-Digest"] == web_archive.digest(body)
    fields = web_archive.read_record(bytes(metadata.record))[1].decode()
    assert "source-header-server: x\r\n" in fields and web_archive.digest(PAGE.encode()) in fields


def chunked(body: bytes, size: int) -> bytes:
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(body[i:i + size]), body[i:i + size]) for i in range(0, len(body), size)) + b"0\r\n\r\n"


# Responses made up for the test: headers, body as sent, and the text wanted.
BODY = PAGE.encode()
RAW_DEFLATE = zlib.compressobj(wbits=-15)
RESPONSES = [
    ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(BODY), PAGE_TEXT),
    ("Transfer-Encoding: chunked", chunked(BODY, 50), PAGE_TEXT),
    ("transfer-encoding: Chunked\r\ncontent-encoding: x-gzip", chunked(gzip.compress(BODY[:90]) + gzip.compress(BODY[90:]), 70), PAGE_TEXT),
    ("Content-Encoding: deflate", zlib.compress(BODY), PAGE_TEXT),
    ("Content-Encoding: deflate", RAW_DEFLATE.compress(BODY) + RAW_DEFLATE.flush(), PAGE_TEXT),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", BODY, PAGE_TEXT),             # decoded before it was archived
    ("Transfer-Encoding: chunked", b"20\r\n<p>A sentence that was cut", "A sentence that was cut"),
    ("Content-Type: image/png", b"\x89PNG\r\n\x1a\n<p>no text</p>", ""),
    ("Content-Encoding: br", b"\x0b\x02\x80", ""),
    ("Content-Type: Text/HTML; Charset='latin-1'; x=y", "<p>caf\u00e9 au lait</p>".encode("latin-1"), "caf\u00e9 au lait"),
    ("Content-Type: application/xhtml+xml; charset=none-such", b"<p>plain words</p>", "plain words"),
]


def test_archived_bodies_are_decoded(spark):
    rows = [(f"urn:{i}", "http://a/", None, f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body) for i, (headers, body, _) in enumerate(RESPONSES)]
    found = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    texts = {r.source_id: web_archive.read_record(bytes(r.record))[1].decode() for r in found.where("record_type = 'conversion'").collect()}
    assert texts == {f"urn:{i}": text for i, (_, _, text) in enumerate(RESPONSES)}
    digests = {r.source_id: r.source_digest for r in found.collect()}
    assert digests["urn:1"] == web_archive.digest(BODY) and digests["urn:0"] == web_archive.digest(RESPONSES[0][1])


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:250:2] = vectors[40]                     # a hundred copies of one vector, queries among them
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [float("inf")] + [0.0] * 7), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        assert found[q] == [(i, round(scores[i], 9)) for i in best]
    assert set(found) == {*range(0, 300, 20)}
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_index_recall():
    """Held against brute force where only part of a block is ranked again."""
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = vector_search._lift(vectors[rng.choice(6000, vector_search.PIVOTS, replace=False)], 1.0)
    queries = vectors[::200]
    found = vector_search.search_block(vectors, queries, pivots, 1.0)
    best = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.mean([len({*b} & {*f}) / 20 for b, f in zip(best, found)]) >= 0.9


def test_recall_beside_many_copies(spark):
    """The vector of least hash, which is a pivot, is copied more often than there are pivots."""
    vectors = np.random.default_rng(19).normal(size=(4000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    copied = vector_search.valid_vectors(table).orderBy("hash_a").first().embedding
    table = table.unionByName(spark.createDataFrame([(4000 + i, copied) for i in range(600)], table.schema)).repartition(4)
    found = defaultdict(set)
    for r in vector_search.nearest_vectors(table, F.col("vec_id").isin([*range(0, 4000, 100)])).collect():
        found[r.query_id].add(round(r.score, 9))
    exact = np.vstack([vectors, [copied] * 600])
    shares = []
    for q in range(0, 4000, 100):
        best = {round(s, 9) for s in np.sort(np.delete(exact @ exact[q], q))[-20:]}
        shares.append(len(best & found[q]) / len(best))
    assert np.mean(shares) >= 0.9


@pytest.mark.parametrize("broadcast_links", [200_000, 0])
@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(40)],                                # a chain
    [(9, i) for i in range(9)] + [(8, 9), (3, 3), (20, 21)],        # a star with repeats, a loop and a pair
    [(i * 7 % 60, i * 11 % 60) for i in range(45)],
    [(3, 3)]])
def test_components_equal_union_find(spark, monkeypatch, links, broadcast_links):
    monkeypatch.setattr(components, "BROADCAST_LINKS", broadcast_links)
    parent = {node: node for link in links for node in link}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted((node, find(node)) for node in parent if find(node) != node)


def test_short_and_unlabelled_texts_stay(spark):
    rng = random.Random(7)
    table = documents(spark, [(i, prose(rng, 60)) for i in range(30)]).withColumn("lang", F.lit("xx"))
    learned = language_id.train_prototypes(table)
    foreign = "".join(rng.choices("αβγδεζηθικλμ ", k=600))
    asked = documents(spark, [(1, prose(rng, 1)), (2, prose(rng, 40)), (3, foreign), (4, "12 34"), (5, None)])
    assert {r.doc_id for r in language_id.keep_languages(asked, learned).collect()} == {1, 2}
    assert language_id.keep_languages(asked, {}).count() == 5
