"""Verdicts on web addresses, from rules and else from the words in host names and paths.

A rule names a host and the start of a path; it fits that host with all its subdomains, and of
several rules the longest decides.  Where no rule fits, the letters of host and path are cut into
words: names such as ``freecasinobonus`` are split by the most probable sequence of words
(Viterbi) under word frequencies counted over all page texts.  Multinomial naive Bayes then
compares the words with examples of unwanted and of ordinary sites.

A word enters the frequency table from one in a million words on, so the table has at most a million
words whatever the size of the corpus.  A string that is no known word costs more with
every letter, so short known words inside it don't tear it apart.  Words outside the
examples say nothing about a site.

Defined results: the host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; the path follows up to ``?``, ``#`` or the end.  A null address, or one
without ``://``, has neither, and like every address without telling words it is allowed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 1e-6          # of all words, from which on a word is known
EXAMPLE_SHARE = 1e-5        # least frequency of the example words
LONGEST_WORD = 20
UNWANTED_PRIOR = 0.2
SMOOTHING = 0.05            # little, since an example word stands once for all its uses
URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LETTERS = re.compile(r"[^\W\d_]+")

# Words of site names and paths by which unwanted sites are known: gambling, pornography, dubious
# medicine, spam and bait, tracking and advertising, malware and piracy, fraud.
UNWANTED = """
casino casinos poker bet bets betting slots jackpot roulette blackjack gambling wager bookmaker win bonus lottery
porn porno sex sexy xxx adult nude erotic escort escorts webcam hentai fetish milf hookup
viagra cialis pills pill pharmacy meds steroids slimming
spam cheap free prize giveaway clickbait replica discount unlimited earn rich payday
ads ad advert adserver popup tracker track tracking pixel banner affiliate doubleclick
malware virus phishing crack cracked keygen warez torrent pirated hack hacked stresser
scam scams fraud fake counterfeit loan loans
blog forum shop video photo club kids
""".split()
# Words of ordinary sites.  What both kinds use, such as ``blog``, stands in both lists.
ORDINARY = """
news blog journal magazine press article archive library museum gallery books reading
university college school education science research history language wiki encyclopedia docs documentation
health hospital clinic garden cooking recipe recipes travel weather maps sport football music film theatre
shop store market bank insurance jobs city council government police court community forum club church
software developer code data engineering design photo video radio family kids nature animals free win track
""".split()


def count_words(texts: DataFrame, column: str) -> dict[str, float]:
    """Frequencies of the words of all texts, markup left out, from ``LEAST_SHARE`` on."""
    plain = F.lower(F.regexp_replace(F.col(column), r"<[^>]*>", " "))
    words = (texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word"))
             .where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = words.agg(F.sum("n").alias("total"))        # one row
    known = words.crossJoin(F.broadcast(total)).where(F.col("n") >= LEAST_SHARE * F.col("total"))
    return {row["word"]: row["share"] for row in known.select("word", (F.col("n") / F.col("total")).alias("share")).toLocalIterator()}


def unknown_cost(length: int) -> float:
    return (length + 6) * math.log(10)


def segment(name: str, costs: dict[str, float]) -> list[str]:
    """The words of least total cost that make up a name; unknown strings are possible too."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        # a long unknown string is one word, whatever its length
        options = [(best[0][0] + unknown_cost(end), 0)]
        for start in range(max(0, end - LONGEST_WORD), end):
            options.append((best[start][0] + costs.get(name[start:end], unknown_cost(end - start)), start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_evidence(unwanted: list[str], ordinary: list[str]) -> dict[str, float]:
    """Log odds of each example word for unwanted against ordinary sites, smoothed by ``SMOOTHING``."""
    bad, good = Counter(unwanted), Counter(ordinary)
    vocabulary = bad.keys() | good.keys()
    share = lambda counts, word: (counts[word] + SMOOTHING) / (counts.total() + SMOOTHING * len(vocabulary))
    return {word: math.log(share(bad, word) / share(good, word)) for word in vocabulary}


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path."""
    found = URL.search(url or "")
    if not found:
        return "", ""
    return re.sub("[A-Z]+", lambda part: part[0].lower(), found[1]), found[2]


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule, and its verdict, for an address.  ``rules`` lists (path, verdict) by host."""
    fitting, domain = [], host
    while True:
        fitting += [(domain + start, verdict) for start, verdict in rules.get(domain, []) if path.startswith(start)]
        if "." not in domain:
            return max(fitting, key=lambda rule: len(rule[0]), default=None)
        domain = domain.split(".", 1)[1]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], unwanted: list[str] = UNWANTED, ordinary: list[str] = ORDINARY,
               text: str = "html") -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, unwanted`` for every page.

    ``rules`` are (address, verdict) such as ``("example.com/en/", "block")``.  ``rule`` is the one
    that decided, or null; ``unwanted`` is the probability by the words, null where a rule decided.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for address, verdict in rules:
        host, slash, path = address.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))
    evidence = word_evidence(unwanted, ordinary)
    shares = count_words(pages, text)
    shares |= {word: max(shares.get(word, 0.0), EXAMPLE_SHARE) for word in evidence}
    costs = pages.sparkSession.sparkContext.broadcast({word: -math.log(share) for word, share in shares.items()})
    prior = math.log(UNWANTED_PRIOR / (1 - UNWANTED_PRIOR))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(1 << 16)
        def odds(name: str) -> float:
            return sum(evidence.get(word, 0.0) for word in segment(name, costs.value))

        for batch in batches:
            found = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = fitting_rule(host, path, by_host) or (None, None)
                unwanted = None
                if rule is None:
                    score = prior + sum(map(odds, LETTERS.findall(f"{host} {path}".lower())))
                    unwanted = 1 / (1 + math.exp(-max(-700.0, min(700.0, score))))
                    verdict = "block" if score > 0 else "allow"
                found.append((host, path, rule, verdict, unwanted))
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(c, pa.string()) for c in columns[:4]),
                                              pa.array(columns[4], pa.float64())], JUDGED)

    return pages.select("page_id", "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, unwanted double")


JUDGED = ["page_id", "host", "path", "rule", "verdict", "unwanted"]
