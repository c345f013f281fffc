"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram is the element-wise
product of its three letters' vectors, each rotated by its place, so ``abc`` and
``cba`` differ.  A document is the sum of its trigrams, a language the sum of its
training documents, and a document gets the language of largest cosine.

Texts are lower-cased; every run of non-letters counts as one separator, which is
also put before and after the text.

Defined results: a text that is null, empty or without a letter gives ``und`` with
score 0.  So does any text when no labelled training row exists.  Equal cosines go to
the language that sorts first.  Repeated rows are each predicted; columns other than
``doc_id``, ``text`` and (for training) ``lang`` are ignored.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.worker_cache import release

UNDETERMINED = "und"
DIMENSIONS = 1024
LETTERS = 252          # letter classes; class 0 is the separator
BLOCK = 256            # documents profiled together, which bounds the working matrices
FOLDS = 4
HELD_OUT_FOLD = 2


@cache
def _letter_classes() -> np.ndarray:
    """The letter class of every code point: 0 for non-letters."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(0x110000) % (LETTERS - 1) + 1, 0).astype(np.int32)


@cache
def _rotated_letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors, rotated for the first, second and third place of a trigram."""
    base = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base


def _trigrams(text: str) -> np.ndarray:
    """The trigram codes of a text, empty when it has no letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    classes = _letter_classes()[points]
    classes = classes[(classes > 0) | np.r_[True, classes[:-1] > 0]]
    if len(classes) < 2 or not classes.any():
        return np.empty(0, np.int32)
    if classes[-1]:
        classes = np.r_[classes, 0]
    return (classes[:-2] * LETTERS + classes[1:-1]) * LETTERS + classes[2:]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One unit-length row per text; a zero row for texts without letters."""
    counted = [np.unique(_trigrams(t or ""), return_counts=True) for t in texts]
    codes = np.unique(np.concatenate([c for c, _ in counted])) if counted else np.empty(0, np.int32)
    counts = np.zeros((len(texts), len(codes)), np.float32)
    for row, (own, n) in zip(counts, counted):
        row[np.searchsorted(codes, own)] = n
    first, second, third = _rotated_letters()
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(codes), 8192):
        part = codes[at:at + 8192]
        bound = first[part // LETTERS ** 2] * second[part // LETTERS % LETTERS] * third[part % LETTERS]
        out += counts[:, at:at + 8192] @ bound.astype(np.float32)
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, lengths, out=np.zeros_like(out), where=lengths > 0)


def _bundles(batches):
    """Sum the profiles of each language within every batch."""
    release()
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        sums: dict[str, np.ndarray] = {}
        for at in range(0, len(texts), BLOCK):
            rows = profiles(texts[at:at + BLOCK])
            for lang in set(langs[at:at + BLOCK]):
                own = rows[langs[at:at + BLOCK] == lang].sum(axis=0, dtype=np.float64)
                sums[lang] = sums.get(lang, 0) + own
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})


def train_prototypes(labelled: DataFrame, rows_per_language: int = 1500) -> dict[str, np.ndarray]:
    """Fit one prototype per language on a bounded sample of the labelled rows.

    ``rows_per_language`` is the expected number of rows taken from each language; rows
    are chosen by a hash of ``doc_id``, so reruns take the same ones.  Returns one vector
    of ``DIMENSIONS`` numbers per language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("prototypes")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    summed = (labelled.where(draw < share[F.col("lang")])
              .mapInArrow(_bundles, "lang string, bundle array<double>")
              .select("lang", F.posexplode("bundle").alias("at", "value"))
              .groupBy("lang", "at").agg(F.sum("value").alias("value")))
    prototypes: dict[str, np.ndarray] = {}
    for row in summed.collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(prototypes.items()) if v.any()}


def predict_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row; the score is the cosine, at least 0."""
    names = [*prototypes] or [UNDETERMINED]
    table = np.stack([*prototypes.values()]) if prototypes else np.zeros((1, DIMENSIONS), np.float32)

    def predict(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for at in range(0, len(ids), BLOCK):
                rows = profiles(texts.slice(at, BLOCK).to_pylist())
                cosines = rows @ table.T
                best = cosines.argmax(axis=1)
                scores = np.clip(cosines[np.arange(len(rows)), best], 0, 1).astype(np.float64)
                known = rows.any(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.slice(at, BLOCK),
                    "lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known)],
                    "score": np.where(known, scores, 0.0)})

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], least_score: float = 0.1, short: int = 80) -> DataFrame:
    """Keep the rows whose text is in one of the known languages.

    Texts without letters go, and those that no prototype resembles more than chance would: the
    cosine with an unrelated profile has a standard deviation of 0.03.  A text of fewer than
    ``short`` characters has too few trigrams to tell and stays.  Without prototypes all rows stay.
    """
    if not prototypes:
        return documents
    table = np.stack([*prototypes.values()])

    def keep(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                texts = part.column("text").to_pylist()
                rows = profiles(texts)
                brief = np.array([len(text or "") < short for text in texts])
                yield part.filter(pa.array(rows.any(axis=1) & (brief | ((rows @ table.T).max(axis=1) >= least_score))))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id="doc_id"):
    """Whether a document is kept out of training: a quarter of them, by the CRC-32 of the id's text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def identify_languages(documents: DataFrame, rows_per_language: int = 1500) -> DataFrame:
    """Train on the labelled rows that are not held out, then predict every row.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    prototypes = train_prototypes(documents.where(~held_out()), rows_per_language)
    return predict_language(documents, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
