"""Token-id files in patched frame-of-reference blocks.

Documents are encoded in ascending ``doc_id`` order, each closed by an end id, and stored
as shards: one Parquet row each, so that Spark's own writer handles retries and remote
folders.  A shard's ids are cut into blocks of 128.  A block stores

====================  ===============================================================
minimum               32-bit, subtracted from every id
width                 8-bit: bits that hold 90% of the differences
exceptions            8-bit count of ids that need more bits
packed                128 differences, ``width`` low bits each
exception list        (8-bit place, 32-bit high part) per exception
====================  ===============================================================

and the shard indexes the byte at which each block starts, so any document can be read
without decoding those before it.

Defined results: null and empty texts are stored as the end id alone.  Repeated rows are
stored once each, next to each other.  An empty table gives no shards.  Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.worker_cache import keep

BLOCK = 128
HEAD = 6
PACKED_SHARE = 0.9
SHARD_DOCUMENTS = 512
CACHED = 1_000_000      # words that a worker keeps
ENCODED_BYTES = 16_000_000      # of texts looked up at once

# What the tokenizer splits off before it merges, as far as it is plain: words, marks and
# single line ends.  Words with anything else go through the library's whole encoding.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:;=?@\[-`{-~"
PLAIN = re.compile(rf"[{LETTERS}]+|[{MARKS}]+|\n(?=\S)")
MARKED = rf"(?s)^(?P<word>[^<]*[{LETTERS}0-9])(?P<marks>[{MARKS}]+)$"      # marks after a word are merged by themselves

SHARDS = ("part int, shard int, n_ids long, first_doc long, doc_ids array<long>, doc_ids_count array<int>, "
          "block_starts array<int>, blocks binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Encode ids below 2**32; returns the blocks' start bytes and the blocks."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return np.empty(0, np.int32), b""
    values = np.full(n_blocks * BLOCK, ids[-1], np.uint32)
    values[:len(ids)] = ids
    values = values.reshape(n_blocks, BLOCK)
    low = values.min(axis=1)
    values = values - low[:, None]
    common = np.partition(values, int(BLOCK * PACKED_SHARE), axis=1)[:, int(BLOCK * PACKED_SHARE)]
    widths = np.ceil(np.log2(common.astype(np.float64) + 1)).astype(np.int64)
    high = (values.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    n_high = (high > 0).sum(axis=1)
    sizes = HEAD + BLOCK // 8 * widths + 5 * n_high
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4")[:, None].view(np.uint8)
    out[starts + 4], out[starts + 5] = widths, n_high
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = (values[own][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[starts[own][:, None] + HEAD + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(high)
    nth = np.arange(len(block)) - (np.cumsum(n_high) - n_high)[block]
    at = starts[block] + HEAD + BLOCK // 8 * widths[block] + 5 * nth
    out[at] = place
    out[at[:, None] + 1 + np.arange(4)] = high[block, place].astype("<u4")[:, None].view(np.uint8)
    return starts.astype(np.int32), out.tobytes()


def unpack(starts: np.ndarray, blocks: bytes, n_ids: int) -> np.ndarray:
    """Decode what ``pack`` has written."""
    data, starts = np.frombuffer(blocks, np.uint8), np.asarray(starts, np.int64)
    if not len(starts):
        return np.empty(0, np.uint32)
    low = np.ascontiguousarray(data[starts[:, None] + np.arange(4)]).view("<u4")[:, 0]
    widths, n_high = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        packed = data[starts[own][:, None] + HEAD + np.arange(BLOCK // 8 * width)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        values[own] = bits @ (1 << np.arange(width, dtype=np.uint32))
    block = np.repeat(np.arange(len(starts)), n_high)
    nth = np.arange(len(block)) - (np.cumsum(n_high) - n_high)[block]
    at = starts[block] + HEAD + BLOCK // 8 * widths[block] + 5 * nth
    high = np.ascontiguousarray(data[at[:, None] + 1 + np.arange(4)]).view("<u4")[:, 0]
    values[block, data[at]] |= (high.astype(np.uint64) << widths[block].astype(np.uint64)).astype(np.uint32)
    return (values + low[:, None]).reshape(-1)[:n_ids]


@cache
def _byte_marks() -> dict[int, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return dict(zip([b for b in range(256) if b not in visible], range(256, 512)))


class Encoder:
    """Encodes texts with a tokenizer file, reusing the ids of recurring words.

    A byte-level tokenizer never merges across a single space between two visible
    characters, so texts are cut there; any other text or tokenizer is encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # one thread per task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        layout = json.loads(self.tokenizer.to_str())
        self.cuts = (layout["normalizer"] is None and (layout["pre_tokenizer"] or {}).get("type") == "ByteLevel"
                     and not any(" " in t["content"] or "<" not in t["content"] or t["lstrip"] or t["rstrip"]
                                 for t in layout["added_tokens"]))
        # words, their ids as they stand after a space, and when each was last used
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        self.used, self.turn = np.empty(0, np.int32), 0
        self.pieces: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, piece: str) -> bytes:
        """The ids of one plain piece, merged by the library's model."""
        if piece.isascii():
            marked = piece.replace(" ", "Ġ").replace("\n", "Ċ")
        else:
            marked = piece.encode().decode("latin-1").translate(_byte_marks())
        return array("I", [t.id for t in self.tokenizer.model.tokenize(marked)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= CACHED // 10:
                self.pieces.clear()
            found = self.pieces[piece] = self._merge(piece)
        return found

    def _learn(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word after a space; None for a run of white space, which can't be cut."""
        out, rest = [], []
        for word in words:
            pieces = PLAIN.findall(word)
            if len(pieces) == 1 and pieces[0] == word:
                out.append(self._merge(" " + word))
            elif pieces and pieces[0][0] != "\n" and "".join(pieces) == word:
                out.append(b"".join(map(self._piece, [" " + pieces[0], *pieces[1:]])))
            else:
                if word and not word[0].isspace() and not word[-1].isspace():
                    rest.append(len(out))
                out.append(None)
        for at, ids in zip(rest, self._whole([" " + words[at] for at in rest])):
            out[at] = ids
        return out

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, new ones learned; the words unused for longest are given up."""
        self.turn += 1
        if len(self.words) > CACHED:
            recent = pa.array(np.argpartition(-self.used, CACHED // 2)[:CACHED // 2])
            self.words, self.ids, self.used = self.words.take(recent), self.ids.take(recent), self.used[recent]
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        places = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        self.used[places[places >= 0]] = self.turn
        places[places < 0] = np.arange(len(self.words), len(self.words) + len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(self._learn(new.to_pylist()), pa.large_binary())])
        self.used = np.append(self.used, np.full(len(new), self.turn, np.int32))
        return self.ids.take(pa.array(places))

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        """The ids of distinct chunks: those of the word and of the marks after it."""
        parts = pc.extract_regex(chunks, MARKED)
        words = pc.coalesce(pc.struct_field(parts, "word"), chunks).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parts, "marks"), "").dictionary_encode()
        mark_ids = pa.array([self._piece(m) if m else b"" for m in marks.dictionary.to_pylist()], pa.large_binary())
        return pc.binary_join_element_wise(self._word_ids(words.dictionary).take(words.indices), mark_ids.take(marks.indices),
                                           pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if not self.cuts or not texts:
            return self._whole(texts)
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        chunks = cut.values.dictionary_encode()
        found = self._chunk_ids(chunks.dictionary).take(chunks.indices)
        # where each text's chunks start, each chunk's ids, and the uncut runs before each chunk
        places = cut.offsets.to_numpy()
        starts, ids = np.frombuffer(found.buffers()[1], np.int64), memoryview(found.buffers()[2] or b"")
        runs = np.append(0, np.cumsum(found.is_null().to_numpy(zero_copy_only=False)))
        second, end = places[:-1] + 1, places[1:]
        uncut = runs[end] > runs[second]
        firsts = [text.partition(" ")[0] for text in texts]
        out = []
        for text, first, first_ids, n, run, a, b in zip(texts, firsts, self._whole(firsts), end - second, uncut, starts[second], starts[end]):
            # white space at an end of a chunk: the run around it must stay whole
            out += self._whole([text]) if run or n and (not first or first[-1].isspace()) else [first_ids + ids[a:b]]
        return out


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every text and write the shards to the new folder ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that every executor can read.
    """
    def encode(batches):
        from pyspark import TaskContext

        encoder = keep(("encoder", tokenizer_file), lambda: Encoder(tokenizer_file))
        part, shard = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            size = batch.nbytes // max(1, batch.num_rows) + 1
            at_once = SHARD_DOCUMENTS * max(1, ENCODED_BYTES // (size * SHARD_DOCUMENTS))
            for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
                if at % at_once == 0:
                    ahead = encoder.encode([t or "" for t in batch.column("text").slice(at, at_once).to_pylist()])
                doc_ids = batch.column("doc_id").slice(at, SHARD_DOCUMENTS).to_pylist()
                encoded = [ids + end for ids in ahead[at % at_once:at % at_once + SHARD_DOCUMENTS]]
                ids = np.frombuffer(b"".join(encoded), "<u4")
                starts, blocks = pack(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_ids": [len(ids)],
                    "first_doc": pa.array(doc_ids[:1], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_ids_count": pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int32())),
                    "block_starts": pa.array([starts], pa.list_(pa.int32())), "blocks": [blocks]})
                shard += 1

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SHARDS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards: ``doc_id, start, n_tokens, ids`` per document.

    ``start`` counts the ids of all documents before it; ``ids`` holds the document's
    ids, the end id included, as little-endian 32-bit numbers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # one row per written partition is ordered in one place, the shards only within theirs
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = (shards.select("part", "shard", "n_ids").join(parts, "part")
              .select("part", "shard", (F.col("part_start") + F.coalesce(
                  F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0))).alias("shard_start")))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["block_starts"], row["blocks"], row["n_ids"]).astype("<u4")
                counts = np.array(row["doc_ids_count"], np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["shard_start"] + ends - counts, "n_tokens": counts,
                    "ids": [data[e - n:e].tobytes() for e, n in zip(ends, counts)]})

    return (shards.join(starts, ["part", "shard"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


