"""Mix document sources to target weights by Poisson replication.

A source's repetition rate is its target share of the corpus over its actual share, both in
bytes of text.  Each document draws its number of copies from a Poisson distribution with
that mean, by inverting the distribution at a number hashed from the document and a seed.
The copies are then shuffled globally.  The draw needs no state, so a retried task repeats it.

Rates above 16 are drawn as a sum of equal parts of at most 16, which keeps the inversion
exact in double precision.

Defined results: rows without a source form a source of their own.  With explicit weights,
a source that is not named, or has weight 0, is left out.  Null and empty texts count as one
byte.  Repeated rows get the same number of copies.  All columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = 16.0            # largest mean inverted at once
LARGEST = 80           # the chance of more than this at mean 16 is below 1e-28
BROADCAST_ROWS = 200_000


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, ... ``LARGEST`` as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("sums"))

    def step(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST)), start, step, lambda state: state["sums"])


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Return ``source, rate``: the mean number of copies per document.

    ``weights`` are target weights by source, equal if not given; ``size`` is the size of
    the result in multiples of the input.
    """
    n_bytes = F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("double")
    sizes = documents.groupBy("source").agg(F.sum(n_bytes).alias("n_bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = sizes.agg(F.sum("n_bytes").alias("total")).crossJoin(weighted.agg(F.sum("weight").alias("weights")))   # one row
    return weighted.crossJoin(F.broadcast(total)).where("weight > 0").select(
        "source", (F.lit(size) * F.col("weight") / F.col("weights") * F.col("total") / F.col("n_bytes")).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 7) -> DataFrame:
    """Return the documents' columns, each document repeated by its draw, in random order."""
    rates = source_rates(documents, weights, size)
    parts = F.greatest(F.ceil(F.col("rate") / PART), F.lit(1)).cast("int")
    rates = rates.select(F.struct("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums")).alias("_mix"))
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    draw = lambda part: F.size(F.filter("_mix.sums", lambda c: c <= _uniform(F.col("doc_id"), F.xxhash64("text"), F.lit(seed), part)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_mix.parts")), F.lit(0), lambda n, part: n + draw(part))
    order = F.xxhash64(F.col("doc_id"), F.col("_copy"), F.lit(seed))
    return (documents.join(rates, F.col("source").eqNullSafe(F.col("_mix.source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).withColumn("_order", order)
            .repartition("_order").sortWithinPartitions("_order").select(*documents.columns))
