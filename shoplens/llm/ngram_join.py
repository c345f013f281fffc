"""Groups of near-duplicate documents by the exact Jaccard similarity of their word n-grams.

The documents and their n-grams form a sparse 0/1 matrix; its product with its own
transpose counts the n-grams that two documents share.  Only part of it is needed:

1. Documents with the same n-grams become one class.
2. N-grams get a global order, rare ones first.  Two sets that are similar enough must
   share one of the first ``n - ceil(t n) + 1`` n-grams of each, so only those are posted.
3. Postings are dealt into blocks of n-grams.  Each block multiplies its columns and gives
   partial overlap counts of pairs of similar size; the counts are added up, and a pair goes
   if even a full match of what lies beyond the last shared n-gram can't reach the threshold.
4. The full sets of the pairs left are intersected, and links are joined to components.

A frequent n-gram (``FREQUENT`` classes or more) isn't multiplied, since that would list all
pairs of a large group of near copies.  Its classes are first compared with one pivot, the class
with the least share of rarer n-grams, which is nearest to what the group has in common.
Afterwards only classes outside the pivot's component are compared with the rest of the column.
Where two sets first share an n-gram, what lies beyond it bounds their overlap, and that drops
nearly all of these pairs.  So a group costs about one comparison per class, and no link is lost.

Words are split at ASCII white space, with A-Z lower-cased.  Texts shorter than ``size``
words have their whole sequence as their only n-gram.  N-grams are compared by 64-bit hashes.

Defined results: null and wordless texts have no n-grams and link with nothing.  Equal texts
link.  A component is named by its least ``doc_id``; rows of one id with different texts are
grouped each by its own text.  Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.hashing import BASE, mix, pack_counts, unpack_counts
from shoplens.llm.worker_cache import release
from shoplens.session import stored

FREQUENT = 8                  # classes from which an n-gram's pairs aren't all listed
FREQUENT_KEPT = 1_000_000     # most frequent n-grams that are sent to every task
BROADCAST_ROWS = 200_000
PIECE = 1 << 20               # bytes of a text that are hashed at once
SETS_SENT = 1 << 18           # n-grams of compared sets in one Arrow batch
FLUSH = 1 << 21               # n-grams gathered by a task before they are dealt out
POSTING = np.dtype([("ngram", "<u8"), ("class", "<i8"), ("n", "<i4"), ("rank", "<i4")])


@cache
def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers per byte, and the powers of the hash's base and of its inverse."""
    numbers = np.random.default_rng(4).integers(1, 1 << 63, 256, np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    powers = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(length - 1, base)])
    return numbers, powers(BASE), powers(inverse)


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)      # bytes: lowers A-Z only
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = []
    for at in range(0, len(data), PIECE):                # words that start in one piece
        own = slice(*np.searchsorted(starts, (at, at + PIECE)))
        if own.start < own.stop:
            begin, end = starts[own.start], ends[own.stop - 1]
            numbers, powers, inverse = _tables(1 << max(16, int(end - begin).bit_length()))
            sums = np.r_[np.uint64(0), np.cumsum(numbers[data[begin:end]] * powers[:end - begin])]
            words.append(mix((sums[ends[own] - begin] - sums[starts[own] - begin]) * inverse[starts[own] - begin]))
    words = np.concatenate(words)
    width = min(size, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        joined = joined * BASE + words[at:len(words) - width + 1 + at]
    return np.unique(mix(joined))


def class_of(ngrams: np.ndarray) -> int:
    """A 64-bit name for the documents with these n-grams."""
    return int.from_bytes(blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches, size: int):
    """The distinct non-empty n-gram sets of a task, with their class."""
    release()
    seen = set()
    for batch in batches:
        for text in batch.column("text"):
            ngrams = ngram_set(text.as_py(), size)
            if len(ngrams) and (name := class_of(ngrams)) not in seen:
                seen.add(name)
                yield name, ngrams


def _dealt(buckets: np.ndarray, rows: np.ndarray):
    """Sort fixed-width rows into (bucket, bytes) pairs."""
    order = np.argsort(buckets, kind="stable")
    buckets, rows = buckets[order], rows[order]
    cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    return buckets[cuts].tolist(), [part.tobytes() for part in np.split(rows, cuts[1:])]


def frequent_ngrams(documents: DataFrame, size: int, n_blocks: int) -> dict[str, np.ndarray]:
    """The most frequent n-grams, by the upper 40 bits of their hash, with their counts.

    Only the order of n-grams depends on this, never a result.  At most ``FREQUENT_KEPT``.
    """
    def gather(batches):
        def flush():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            blocks = (values * np.uint64(n_blocks) >> np.uint64(40)).astype(np.int32)
            cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
            parts = [pack_counts(v, c) for v, c in zip(np.split(values, cuts[1:]), np.split(counts, cuts[1:]))]
            return pa.RecordBatch.from_pydict({"block": pa.array(blocks[cuts], pa.int32()), "ngrams": parts})

        held, n = [], 0
        for _, ngrams in _sets(batches, size):
            held.append(ngrams >> np.uint64(24))
            n += len(ngrams)
            if n >= FLUSH:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        values, held = (np.concatenate(x) for x in zip(*map(unpack_counts, table.column("ngrams").to_pylist())))
        order = np.argsort(values)
        values = values[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        counts = np.add.reduceat(held[order], first)
        often = counts >= FREQUENT
        return pa.table({"ngram": values[first][often].astype(np.int64), "count": counts[often]})

    counted = stored(documents.select("text").mapInArrow(gather, "block int, ngrams binary")
                     .groupBy("block").applyInArrow(count, "ngram long, count long"), "frequent-ngrams")
    level = F.floor(F.log2("count"))
    least, kept = 64, 0
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        if (kept := kept + row["count"]) > FREQUENT_KEPT:
            break
        least = row["level"]
    table = counted.where(level >= least).toArrow()
    order = np.argsort(table.column("ngram").to_numpy())
    return {"ngram": table.column("ngram").to_numpy()[order].astype(np.uint64), "count": table.column("count").to_numpy()[order]}


def post_ngrams(documents: DataFrame, size: int, percent: int, n_blocks: int) -> DataFrame:
    """Post the first n-grams of every set.

    Rows are either ``block, postings`` (packed, of rare n-grams) or ``ngram, class, n, rank`` (frequent).
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_ngrams(documents, size, n_blocks))

    def post(batches):
        known, counts = frequent.value["ngram"], frequent.value["count"]

        def flush():
            rows, often = np.concatenate(held), np.concatenate(held_often)
            rare, rest = rows[~often], rows[often]
            names, parts = _dealt((rare["ngram"] % np.uint64(n_blocks)).astype(np.int32), rare) if len(rare) else ([], [])
            nothing = [None] * len(parts)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary()), pa.array(nothing, pa.int64()),
                                              pa.array(nothing, pa.int64()), pa.array(nothing, pa.int32()), pa.array(nothing, pa.int32())], POSTED)
            nothing = pa.nulls(len(rest))
            yield pa.RecordBatch.from_arrays([nothing.cast(pa.int32()), nothing.cast(pa.binary()), pa.array(rest["ngram"].astype(np.int64)),
                                              pa.array(rest["class"]), pa.array(rest["n"]), pa.array(rest["rank"])], POSTED)

        held, held_often, n_held = [], [], 0
        for name, ngrams in _sets(batches, size):
            n = len(ngrams)
            count = np.zeros(n, np.int64)
            if len(known):
                upper = ngrams >> np.uint64(24)
                at = np.minimum(np.searchsorted(known, upper), len(known) - 1)
                count = np.where(known[at] == upper, counts[at], 0)
            first = np.lexsort((ngrams, count))[:n + (-n * percent // 100) + 1]
            rows = np.empty(len(first), POSTING)
            rows["ngram"], rows["class"], rows["n"], rows["rank"] = ngrams[first], name, n, np.arange(len(first))
            held.append(rows)
            held_often.append(count[first] > 0)
            n_held += len(rows)
            if n_held >= FLUSH // 4:
                yield from flush()
                held, held_often, n_held = [], [], 0
        if held:
            yield from flush()

    return stored(documents.select("text").mapInArrow(post, "block int, postings binary, ngram long, class long, n int, rank int"), "postings")


POSTED = ["block", "postings", "ngram", "class", "n", "rank"]


def multiply_blocks(posted: DataFrame, percent: int) -> DataFrame:
    """Multiply the rare n-grams' columns and keep the pairs ``a, b`` that can still be similar enough."""
    def multiply(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("postings").to_pylist()), POSTING)
        rows = rows[np.lexsort((rows["class"], rows["ngram"]))]
        same = (rows["ngram"][1:] == rows["ngram"][:-1]) & (rows["class"][1:] == rows["class"][:-1])
        rows = rows[np.r_[True, ~same]]                     # a class may come from several tasks
        ngram, found = rows["ngram"], []
        for step in range(1, len(rows)):                    # rows of one n-gram that stand `step` apart
            left = np.flatnonzero(ngram[step:] == ngram[:-step])
            if not len(left):
                break
            a, b = rows[left], rows[left + step]
            fits = 100 * np.minimum(a["n"], b["n"]).astype(np.int64) >= percent * np.maximum(a["n"], b["n"]).astype(np.int64)
            found.append((a[fits], b[fits]))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (rows[:0], rows[:0])
        return pa.table({"a": a["class"], "b": b["class"], "n_a": a["n"], "n_b": b["n"], "rank_a": a["rank"], "rank_b": b["rank"]})

    beyond = F.least(F.col("n_a") - F.max("rank_a"), F.col("n_b") - F.max("rank_b")) - 1
    overlap = F.count(F.lit(1)) + beyond
    return (posted.where("block IS NOT NULL").select("block", "postings").groupBy("block")
            .applyInArrow(multiply, "a long, b long, n_a int, n_b int, rank_a int, rank_b int")
            .groupBy("a", "b", "n_a", "n_b").agg(overlap.alias("most"))
            .where((100 + percent) * F.col("most") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def similar_pairs(documents: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the pairs of classes whose full n-gram sets are similar enough."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
                     .select("class", F.col("least_id").alias("doc_id")), "compared")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)

    def sets(batches):
        release()
        names, lists, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("class").to_pylist(), batch.column("text")):
                ngrams = ngram_set(text.as_py(), size)
                if len(ngrams) and class_of(ngrams) == name:
                    names.append(name)
                    lists.append(ngrams.view(np.int64))
                    held += len(ngrams)
                if held >= SETS_SENT:
                    yield pa.RecordBatch.from_pydict({"class": names, "ngrams": pa.array(lists, pa.list_(pa.int64()))})
                    names, lists, held = [], [], 0
        yield pa.RecordBatch.from_pydict({"class": pa.array(names, pa.int64()), "ngrams": pa.array(lists, pa.list_(pa.int64()))})

    found = stored(documents.select("doc_id", "text").join(members, "doc_id").select("class", "text")
                   .mapInArrow(sets, "class long, ngrams array<long>").dropDuplicates(["class"]), "compared-sets")
    side = lambda name: found.select(F.col("class").alias(name), F.col("ngrams").alias(f"ngrams_{name}"))
    shared = F.size(F.array_intersect("ngrams_a", "ngrams_b")).cast("long")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", shared.alias("shared"), (F.size("ngrams_a") + F.size("ngrams_b")).alias("total"))
            .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def can_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets can be similar enough if the n-gram at their ``rank`` is the first they share."""
    most = F.least(F.col(f"{one}.n") - F.col(f"{one}.rank"), F.col(f"{other}.n") - F.col(f"{other}.rank")).cast("long")
    return (100 + percent) * most >= percent * (F.col(f"{one}.n") + F.col(f"{other}.n"))


def pivot_pairs(columns: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Compare every class of a frequent n-gram with its pivot."""
    return (columns.alias("x").join(pivots.alias("p"), "ngram")
            .where((F.col("x.class") != F.col("p.class")) & can_link("x", "p", percent))
            .select(F.col("x.class").alias("a"), F.col("p.class").alias("b")))


def remaining_pairs(columns: DataFrame, pivots: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a frequent n-gram and can still link.

    At least one of the two is outside the pivot's component.  Such a class is dropped first if it
    can't link even with a set of the best size that occurs in the column.
    """
    labelled = stored(columns.join(roots.withColumnRenamed("node", "class"), "class", "left")
                      .select("ngram", "class", "n", "rank", F.coalesce("root", "class").alias("root")), "labelled-columns")
    known = stored(pivots.select("ngram", "class").join(labelled, ["ngram", "class"]).select("ngram", F.col("root").alias("main"))
                   .join(labelled.groupBy("ngram").agg(F.min("n").alias("least")), "ngram"), "labelled-pivots")
    left = F.col("n") - F.col("rank")
    outside = (labelled.join(known, "ngram").where(F.col("root") != F.col("main"))
               .where((100 + percent) * left.cast("long") >= percent * (F.col("n") + F.greatest("least", left))))
    return (stored(outside, "outside").alias("x").join(labelled.alias("y"), "ngram")
            .where((F.col("x.root") != F.col("y.root")) & can_link("x", "y", percent))
            .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))


def near_duplicates(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    Documents link when they share ``percent`` of the n-grams that either has; a component
    holds all that links reach.
    """
    n_blocks = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def summarise(batches):
        release()
        for batch in batches:
            sets = [ngram_set(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([class_of(s) if len(s) else None for s in sets], pa.int64())], ["doc_id", "n_shingles", "class"])

    summaries = stored(documents.select("doc_id", "text").mapInArrow(summarise, "doc_id long, n_shingles long, class long"), "ngram-classes")
    classes = summaries.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("least_id"))
    posted = post_ngrams(documents, size, percent, n_blocks)
    pairs = multiply_blocks(posted, percent)
    columns = stored(posted.where("ngram IS NOT NULL").select("ngram", "class", "n", "rank").distinct(), "frequent-columns")
    nearest = F.min(F.struct((F.col("rank") / F.col("n")).alias("share"), "class", "n", "rank"))
    pivots = stored(columns.groupBy("ngram").agg(nearest.alias("pivot")).select("ngram", "pivot.class", "pivot.n", "pivot.rank"), "pivots")
    found = stored(similar_pairs(documents, classes, pairs.unionByName(pivot_pairs(columns, pivots, percent)), size, percent), "links")
    rest = similar_pairs(documents, classes, remaining_pairs(columns, pivots, connected_components(found), percent), size, percent)
    roots = connected_components(found.unionByName(rest))

    named = (classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
             .select("class", "least_id", F.coalesce("root", "class").alias("root")))
    smallest = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = named.join(smallest, "root").select("class", "component_id")
    return (summaries.join(names, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
