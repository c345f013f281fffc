"""Benchmark passages in a corpus, found with a positional inverted index.

The index holds postings (term, document, position) of the training tokens.  Only terms
that can start a search need posting lists: for every window of a test item, its rarest
terms in the corpus.  A search takes those lists, shifts each position by the term's place
in the item, and intersects them: postings that agree on the shifted position propose an
alignment of the item with the document.  The lists of the remaining terms are then read
for the aligned documents alone, and runs of matching positions as long as a window are
exact phrase matches.  Items of which many search terms stand close together, in any order,
are proximity matches.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased.  A
window is ``window`` consecutive words of an item; a shorter item is one window.

Everything runs as DataFrame operations.  Tables derived from the test items are broadcast
only below ``BROADCAST_ROWS`` rows.

Defined results: null, empty and wordless texts have no words and no hits; wordless items
never occur.  Repeated documents each get their result; repeated items count once per
``item_id``.  Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stored

BROADCAST_ROWS = 200_000
SEARCH_TERMS = 2                     # rarest terms of a window that must line up
NEAR_SHARE = 0.6                     # share of an item's search terms that make a proximity match
NO_ID = -(1 << 63)
DOCUMENT = ["doc_key", "text_hash"]  # tells documents apart even where an id is repeated


def words(text: str = "text") -> Column:
    """The words of a text as an array."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _small(df: DataFrame) -> DataFrame:
    """Let a stored table be broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_key"), F.xxhash64("text").alias("text_hash"), "text")


def item_terms(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per word of each distinct item: ``item, item_id, n, width, at, term``."""
    numbered = (benchmark.select("item_id", words().alias("words")).distinct()
                .withColumn("item", F.monotonically_increasing_id()))
    return stored(numbered.select("item", "item_id", F.size("words").alias("n"), F.least(F.size("words"), F.lit(window)).alias("width"),
                                   F.posexplode("words").alias("at", "term")), "test-terms")


def search_terms(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The terms to post: the ``SEARCH_TERMS`` rarest of every window, ``item, at, term, n_terms``."""
    known = _small(stored(items.select("term").distinct(), "test-vocabulary"))
    frequency = (documents.select(F.explode(words()).alias("term")).join(known, "term")
                 .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    starts = F.sequence(F.greatest(F.col("at") - F.col("width") + 1, F.lit(0)), F.least("at", F.col("n") - F.col("width")))
    rarest = Window.partitionBy("item", "start").orderBy("frequency", "at")
    chosen = (items.join(frequency, "term").select("item", "n", "at", "term", "frequency", F.explode(starts).alias("start"))
              .withColumn("nth", F.row_number().over(rarest)).where(F.col("nth") <= SEARCH_TERMS)
              .select("item", "n", "at", "term").distinct())
    return stored(chosen.withColumn("n_terms", F.count(F.lit(1)).over(Window.partitionBy("item"))), "search-terms")


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the posting lists of the given terms: ``term, doc_key, text_hash, position``."""
    posted = _small(stored(terms.select("term").distinct(), "posted-terms"))
    tokens = _keyed(documents).select(*DOCUMENT, F.posexplode(words()).alias("position", "term"))
    return stored(tokens.join(posted, "term"), "postings")


def find_phrases(documents: DataFrame, items: DataFrame, met: DataFrame) -> DataFrame:
    """Exact matches ``doc_key, text_hash, item_id, start, end`` (positions of words, both included)."""
    aligned = stored(met.groupBy(*DOCUMENT, "item", "shift")
                      .agg(F.count_distinct("at").alias("n_met"))
                      .join(_small(items.select("item", "item_id", "width").distinct()), "item")
                      .where(F.col("n_met") >= F.least("width", F.lit(SEARCH_TERMS))), "alignments")
    candidates = _small(stored(aligned.select(*DOCUMENT).distinct(), "aligned-documents"))
    vocabulary = _small(items.select("term").distinct())
    tokens = (_keyed(documents).join(candidates, DOCUMENT, "left_semi")
              .select(*DOCUMENT, F.posexplode(words()).alias("position", "term")).join(vocabulary, "term", "left_semi"))
    expected = (aligned.join(_small(items.select("item", "at", "term")), "item")
                .select(*DOCUMENT, "item", "item_id", "width", "shift", "at", "term", (F.col("shift") + F.col("at")).alias("position")))
    matched = expected.join(tokens, [*DOCUMENT, "position", "term"]).dropDuplicates([*DOCUMENT, "item", "shift", "at"])
    # consecutive places have the same distance to their row number
    run = F.col("at") - F.row_number().over(Window.partitionBy(*DOCUMENT, "item", "shift").orderBy("at"))
    return (matched.withColumn("run", run).groupBy(*DOCUMENT, "item", "item_id", "width", "shift", "run")
            .agg(F.min("position").alias("start"), F.max("position").alias("end"))
            .where(F.col("end") - F.col("start") + 1 >= F.col("width")).select(*DOCUMENT, "item_id", "start", "end"))


def find_near(items: DataFrame, met: DataFrame) -> DataFrame:
    """Proximity matches ``doc_key, text_hash, item_id``: most search terms within an item's length, in any order."""
    stretch = F.floor(F.col("position") / F.col("n"))
    return (met.select(*DOCUMENT, "item", "at", "n_terms", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
            .groupBy(*DOCUMENT, "item", "stretch", "n_terms").agg(F.count_distinct("at").alias("n_met"))
            .where((F.col("n_met") >= 2) & (F.col("n_met") >= NEAR_SHARE * F.col("n_terms")))
            .join(_small(items.select("item", "item_id").distinct()), "item").select(*DOCUMENT, "item_id").distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return one row per document with its hits.

    ``doc_id, n_words, n_hit`` (words inside an occurring window), ``n_items,
    items_sha256`` (of the occurring items' ids), ``contaminated, n_near_items``.
    """
    items = item_terms(benchmark, window)
    terms = search_terms(documents, items)
    postings = build_index(documents, terms)
    met = postings.join(_small(terms), "term").withColumn("shift", F.col("position") - F.col("at"))
    phrases = stored(find_phrases(documents, items, met), "phrases")
    hit = phrases.select(*DOCUMENT, F.explode(F.sequence("start", "end")).alias("position")).groupBy(*DOCUMENT).agg(
        F.count_distinct("position").alias("n_hit"))
    found = phrases.groupBy(*DOCUMENT).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    near = find_near(items, met).groupBy(*DOCUMENT).agg(F.count_distinct("item_id").alias("n_near_items"))
    report = stored(hit.join(found, DOCUMENT, "full").join(near, DOCUMENT, "full"), "contaminated")
    ids = F.array_sort(F.coalesce("items", F.array().cast("array<string>")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_key"), F.xxhash64("text").alias("text_hash"),
                             F.size(words()).cast("long").alias("n_words"))
            .join(_small(report), DOCUMENT, "left")
            .select("doc_id", "n_words", count("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), count("n_near_items")))
