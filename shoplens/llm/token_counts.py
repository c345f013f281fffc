"""Token counts of whole texts by heap-driven byte-pair merging.

A text's symbols form a linked list.  A heap holds the adjacent pairs that the
vocabulary can merge; the pair of lowest rank (leftmost on ties) is popped and merged
until none is left.  The count is the number of initial symbols minus the merges; no
token identifiers are made.  A symbol the vocabulary lacks counts as its UTF-8 bytes.

Merges never cross certain places: before a space that follows other text, and between
Latin letters and other characters.  Whether that holds is read from the vocabulary's pieces.
Texts are cut there, and the counts of recurring chunks are kept in a bounded cache.

Defined results: null and empty texts have 0 bytes and 0 tokens.  Strings that look like
special tokens are ordinary text.  Every row is counted, repeated ones too; columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"                      # the vocabulary's mark for a space
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PARTS = re.compile(f"{SPACE}*[{LATIN}]+|[^{LATIN}]+")
CACHED = 1_000_000                      # entries per cache and worker
CACHED_LENGTH = 64                    # longer chunks are counted without being kept


def count_symbols(text: str, ranks: dict[str, int]) -> int:
    """Merge a chunk's characters by rank and return the number of tokens left."""
    n = len(text)
    rank_of = ranks.get
    piece = [*text]
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]     # the linked list
    heap = [(rank, i, pair) for i, pair in enumerate(map(add, text, text[1:])) if (rank := rank_of(pair)) is not None]
    heapify(heap)
    left_over = n
    while heap:
        _, left, joined = heappop(heap)
        right = after[left]
        if right >= n or not piece[left] or piece[left] + piece[right] != joined:
            continue                                             # one of the two has merged since
        piece[left], piece[right] = joined, ""
        left_over -= 1
        after[left] = right = after[right]
        if right < n:
            before[right] = left
            if (rank := rank_of(pair := joined + piece[right])) is not None:
                heappush(heap, (rank, left, pair))
        if (left := before[left]) >= 0 and (rank := rank_of(pair := piece[left] + joined)) is not None:
            heappush(heap, (rank, left, pair))
    return left_over + sum(len(p.encode()) - 1 for p in piece if p and p not in ranks)


class _Cached(dict):
    """A bounded dictionary that computes missing counts."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> int:
        count = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.clear()
            self[key] = count
        return count


class TokenCounter:
    """Counts tokens under a piece vocabulary with byte fallback."""

    def __init__(self, ranks: dict[str, int]):
        """``ranks`` gives each mergeable piece its merge rank, lowest first."""
        self.cut_at_spaces = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ranks)
        cut_at_letters = all(len(PARTS.findall(p)) == 1 for p in ranks)
        parts = _Cached(lambda part: count_symbols(part, ranks))
        self.parts = parts
        self.chunks = _Cached(lambda chunk: sum(map(parts.__getitem__, PARTS.findall(chunk)))) if cut_at_letters else parts

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.cut_at_spaces:
            return self.parts[marked]
        if SPACE * 2 in marked or marked[-1] == SPACE:
            return sum(map(self.chunks.__getitem__, CHUNKS.findall(marked)))
        return sum(map(self.chunks.__getitem__, [SPACE + word for word in marked[1:].split(SPACE)]))


@cache
def load_counter(model_file: str) -> TokenCounter:
    """Read the merge ranks of a SentencePiece BPE model; one counter per worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return TokenCounter({model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size()) if not special(i)})


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    ``model_file`` is a SentencePiece BPE model that every executor can read;
    ``over_limit`` tells whether a text has more than ``limit`` tokens.
    """
    def count(batches):
        counter = load_counter(model_file)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
