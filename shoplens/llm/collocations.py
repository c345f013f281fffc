"""Phrases of two and three words that stand together far more often than their parts would by chance.

Frequent phrases are found by partitioning.  The corpus is dealt into a few shards and each of
them is mined completely, at a support lowered in proportion: a phrase with ``min_count``
occurrences in all must reach its share of them in at least one shard.  The union of the
locally frequent phrases is then counted exactly over the whole corpus.

The first pass only has to name candidates, so it counts 40-bit hashes, and the union is one
bitmap of fixed size.  Whatever two phrases share a hash or a bit just adds candidates; the second
pass counts the words themselves.

Defined results: A-Z are lower-cased; ``. , ; : ! ?`` and line ends split a text into pieces,
spaces and tabs split pieces into words, and no phrase crosses pieces.  A null text is empty
and a null ``lang`` is ``und``.  Repeated rows count each.  Columns other than ``text`` and
``lang`` are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shoplens.llm.hashing import BASE, mix, pack_counts, unpack_counts
from shoplens.session import stored

SHARDS = 3                  # the local support is a third of min_count
MOST_LOCAL = 255            # greatest local count that is kept; more shards keep the support below
BITMAP_BITS = 28            # 32 MB for the candidates of every task
WORD_BITS = 21              # of a word's number within a task; three of them make a phrase
GATHERED = 1 << 18          # words of a language that are counted at once
HELD = 1 << 20              # distinct phrases that a task holds before it passes them on
SLICE = 1 << 20             # bytes of a text that are split into words at once
# one byte for each byte of a text: lower case, piece ends as a full stop, tabs as spaces
BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in order, with ``.`` between pieces, in lists of bounded size."""
    data, start = text.encode().translate(BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b".", b" . ").split()
        start = end


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


class _Phrases:
    """Counts of all phrases of one to three words in a task's texts, by language.

    A phrase is the numbers of its words side by side in one integer, so counts are exact.
    """

    def __init__(self) -> None:
        self.restart()

    def restart(self) -> None:
        self.numbers = defaultdict(count(1).__next__)
        self.words: dict[str, list[np.ndarray]] = defaultdict(list)     # by language, 0 between pieces
        self.n_words: dict[str, int] = defaultdict(int)
        self.counted: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        self.held = 0

    def add(self, lang: str, text: str) -> None:
        for words in split_words(text):
            self.words[lang].append(np.fromiter(map(self.numbers.__getitem__, words), np.uint64, len(words)))
            self.n_words[lang] += len(words)
        self.words[lang].append(np.zeros(1, np.uint64))
        if self.n_words[lang] >= GATHERED:
            self.count(lang)

    def count(self, lang: str) -> None:
        one = np.concatenate([*self.words.pop(lang), np.zeros(2, np.uint64)])
        self.n_words[lang] = 0
        if b"." in self.numbers:
            one[one == self.numbers[b"."]] = 0
        one, two, three = one[:-2], one[1:-1], one[2:]
        shift = np.uint64(WORD_BITS)
        pairs = (one << shift | two)[(one > 0) & (two > 0)]
        triples = ((one << shift | two) << shift | three)[(one > 0) & (two > 0) & (three > 0)]
        keys, counts = np.unique(np.concatenate([one[one > 0], pairs, triples]), return_counts=True)
        self.counted[lang].append((keys, counts))
        self.held += len(keys)

    def full(self) -> bool:
        return self.held >= HELD or len(self.numbers) >= 1 << (WORD_BITS - 2)

    def flush(self) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
        """Languages with their words by number, phrases and counts; starts over afterwards."""
        for lang in list(self.words):
            self.count(lang)
        words = [b"", *self.numbers]
        for lang, parts in self.counted.items():
            keys, counts = (np.concatenate(x) for x in zip(*parts))
            if len(keys):
                yield lang, words, *_merged(keys, counts)
        self.restart()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    phrases = _Phrases()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            phrases.add(lang, text.as_py())
            if phrases.full():
                yield from phrases.flush()
    yield from phrases.flush()


def _numbers(keys: np.ndarray) -> list[np.ndarray]:
    """The word numbers of phrases, with 0 before the first word of short ones."""
    mask = np.uint64((1 << WORD_BITS) - 1)
    return [keys >> np.uint64(2 * WORD_BITS), keys >> np.uint64(WORD_BITS) & mask, keys & mask]


def _hashes(lang: str, words: list[bytes], keys: np.ndarray) -> np.ndarray:
    """40-bit hashes of phrases of a language."""
    of_word = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    of_word[0] = 0
    first, second, third = (of_word[n] for n in _numbers(keys))
    return mix(((first * BASE + second) * BASE + third) ^ np.uint64(xxh3_64_intdigest(lang.encode()))) >> np.uint64(24)


def candidate_bitmap(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bits of the phrases that are frequent in at least one shard.

    Those whose hash doesn't reach ``min_count`` over all shards are left out again.
    """
    shards = max(SHARDS, -(-min_count // MOST_LOCAL))
    local = -(-min_count // shards)
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_bits = min(16, (4 * partitions).bit_length())

    def gather(batches):
        shard = TaskContext.get().partitionId() % shards
        for lang, words, keys, counts in _counted(batches):
            values, counts = _merged(_hashes(lang, words, keys), counts)
            blocks = (values >> np.uint64(40 - block_bits)).astype(np.int32)
            cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
            packed = [pack_counts(v, c) for v, c in zip(np.split(values, cuts[1:]), np.split(counts, cuts[1:]))]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks[cuts], pa.int32()), "shard": pa.array([shard] * len(cuts), pa.int32()),
                                              "phrases": pa.array(packed, pa.binary())})

    def mine(table: pa.Table) -> pa.Table:
        block, shard_of = table.column("block")[0].as_py(), table.column("shard").to_numpy()
        bits = np.zeros(1 << (BITMAP_BITS - block_bits), bool)
        mined = []
        for shard in np.unique(shard_of):
            packed = table.filter(pa.array(shard_of == shard)).column("phrases").to_pylist()
            mined.append(_merged(*(np.concatenate(x) for x in zip(*map(unpack_counts, packed)))))
        values, totals = _merged(*(np.concatenate(x) for x in zip(*mined)))
        union = np.unique(np.concatenate([phrases[counts >= local] for phrases, counts in mined]))
        union = union[totals[np.searchsorted(values, union)] >= min(min_count, MOST_LOCAL)]
        bits[(union >> np.uint64(40 - BITMAP_BITS)).astype(np.int64) - (block << (BITMAP_BITS - block_bits))] = True
        return pa.table({"block": pa.array([block], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = (texts.mapInArrow(gather, "block int, shard int, phrases binary").groupBy("block")
             .applyInArrow(mine, "block int, bits binary").collect())       # 32 MB in all
    bitmap = np.zeros((1 << block_bits, 1 << (BITMAP_BITS - block_bits - 3)), np.uint8)
    for row in found:
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def phrase_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang, size, phrase, n`` of all phrases of one to three words with ``min_count`` occurrences.

    The row of size 0 holds the number of words in the language.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(candidate_bitmap(texts, min_count))

    def occurrences(batches):
        for lang, words, keys, counts in _counted(batches):
            slots = _hashes(lang, words, keys) >> np.uint64(40 - BITMAP_BITS)
            kept = (bitmap.value[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            total = int(counts[keys < 1 << WORD_BITS].sum())
            keys, counts = keys[kept], counts[kept]
            numbers = _numbers(keys)
            texts_of = pa.array(words, pa.binary())
            # words before the first one of a short phrase are null and left out
            columns = [texts_of.take(pa.array(n.astype(np.int64), mask=n == 0)) for n in numbers]
            phrases = pc.binary_join_element_wise(*columns, pa.scalar(b" "), null_handling="skip")
            sizes = sum((n > 0).astype(np.int32) for n in numbers)
            for start in range(0, len(keys), 1 << 16):
                part = slice(start, start + (1 << 16))
                n = len(keys[part])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array(sizes[part]), phrases[part].cast(pa.string()),
                                                  pa.array(counts[part])], COUNTED)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]), pa.array([total])], COUNTED)

    return stored(texts.mapInArrow(occurrences, "lang string, size int, phrase string, n long")
                  .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrase-counts")


COUNTED = ["lang", "size", "phrase", "n"]


def find_collocations(documents: DataFrame, min_count: int = 10, top: int = 2000, longer_percent: int = 50) -> DataFrame:
    """Return ``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language.

    ``a`` counts the phrase.  Of its cuts into a first part and a rest, with ``l`` and ``r``
    occurrences, the one of least ``score = floor(1000000 a a / (l r))`` counts.  A phrase that
    lies within a longer one goes if that has ``longer_percent`` of its occurrences.  ``n`` is
    the number of words in the language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = phrase_counts(texts, min_count)
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    within = (phrases.where("size = 3").select("lang", F.explode(F.array(F.slice(words, 1, 2), F.slice(words, 2, 2))).alias("part"), "a")
              .groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (phrases.join(within, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < longer_percent * F.col("a"))).drop("longer"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"))
    side = lambda part, name: counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda name: f"CAST({name} AS DECIMAL(19, 0))"
    scored = (cuts.join(side("head", "l"), ["lang", "head"]).join(side("rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * ({exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", "n")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")          # a row per language
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long")))
