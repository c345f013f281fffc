"""A Merkle manifest of a dataset, whose nodes are labelled with the leaves they cover.

Every row is a leaf.  The leaves of a source, by id, have ranks 0, 1, ...; each run of three
neighbouring nodes gets a parent, up to one node per source, and the sources' nodes are joined
in the same way up to the root.  A node carries the interval of leaf ranks below it.  So one
node lies under another if its interval is contained, and its siblings are what is left of the
parent's interval without its own.

Levels come in buckets of six.  Within a source, the nodes that share an ancestor at the top of a
bucket are those with the same rank divided by its width, so containment is an equality join:
it attaches an ancestor, with all that lies above it, once to at most 729 nodes.  Large sources
are spread over many such groups, and no task sees more than one.

Hashes are lower-case hexadecimal SHA-256 of concatenated inputs, digests taken as text.  A
leaf hashes its columns one after another: ``-`` for null, else the number of UTF-8 bytes, ``:``
and the value.

Defined results: rows of one source and id are ordered by their leaf, so repeated rows are leaves
of their own.  Null ids and sources come first.  Other columns are ignored; an empty table gives
no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ordering import dense_positions
from shoplens.session import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3                     # children of a node
BUCKET_LEVELS = 6           # so at most 729 nodes have an ancestor at the top of a bucket in common
BROADCAST_ROWS = 200_000
ALL_SOURCES = -1            # number of the tree over the sources

Node = tuple[int, int, str]                     # first and last leaf rank, digest
Steps = list[tuple[str, str]]                   # siblings to the left and to the right, level by level
NODES = "tree long, first long, last long, n long, digest string"
PATHS = "tree long, first long, digest string, subroot string, lefts array<string>, rights array<string>"


def leaf_digest(**values: Column) -> Column:
    """The digest of a row, with other values for the named columns."""
    def part(name: str) -> Column:
        text = values.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, COLUMNS)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[Node], alone: bool, bucket_levels: int) -> list[list[Node]]:
    """The nodes above some neighbours: up to their only root if they are ``alone``, else one bucket of levels."""
    found = [nodes]
    while len(found[-1]) > 1 or not alone and len(found) <= bucket_levels:
        runs = [found[-1][at:at + RUN] for at in range(0, len(found[-1]), RUN)]
        found.append([(run[0][0], run[-1][1], digest("".join(node[2] for node in run))) for run in runs])
    return found


def steps_up(found: list[list[Node]], above: Steps) -> list[Steps]:
    """For each lowest node its siblings on every level up to the root, given those above the top."""
    paths = [above]
    for parents, nodes in zip(found[::-1], found[-2::-1]):
        below, at = [], 0
        for (_, last, _), path in zip(parents, paths):
            inside = []
            while at < len(nodes) and nodes[at][1] <= last:      # contained in the parent's interval
                inside.append(nodes[at])
                at += 1
            below += [[("".join(n[2] for n in inside if n[1] < first), "".join(n[2] for n in inside if n[0] > end)), *path]
                      for first, end, _ in inside]
        paths = below
    return paths


def fold(leaf: str, steps: Steps) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in steps:
        leaf = digest(left + leaf + right)
    return leaf


def _nodes(table: pa.Table, bucket_levels: int) -> tuple[pa.Table, list[list[Node]]]:
    table = table.sort_by("first")
    nodes = list(zip(*(table.column(name).to_pylist() for name in ("first", "last", "digest"))))
    return table, levels(nodes, table.column("n")[0].as_py() <= RUN ** bucket_levels, bucket_levels)


def _bucket(width: int) -> Column:
    return F.expr(f"first div {width}").alias("bucket")


def grow(leaves: DataFrame, most: int, bucket_levels: int) -> list[DataFrame]:
    """The nodes of all trees at the foot of every bucket of levels, and last their roots.

    ``leaves`` has ``tree, first, last, n, digest``, with ``n`` leaves in a tree and at most ``most``.
    """
    run = RUN ** bucket_levels

    def top(table: pa.Table) -> pa.Table:
        table, found = _nodes(table, bucket_levels)
        (first, last, root), = found[-1]
        return pa.table({"tree": table.column("tree")[:1], "first": [first], "last": [last],
                         "n": [-(-table.column("n")[0].as_py() // run)], "digest": [root]})

    tiers, width = [leaves], run
    while most > 1:
        tiers.append(stored(tiers[-1].select("tree", "first", "last", "n", "digest").groupBy("tree", _bucket(width))
                            .applyInArrow(top, NODES), "manifest-nodes"))
        most, width = -(-most // run), width * run
    return tiers


def _above(paths: pa.Table) -> Steps:
    return list(zip(paths.column("lefts")[0].as_py(), paths.column("rights")[0].as_py()))


def attach(tiers: list[DataFrame], tops: DataFrame, lowest: int, bucket_levels: int) -> DataFrame:
    """Bring the paths of the trees' roots down to the nodes of a lower tier, by containment."""
    def down(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, found = _nodes(nodes, bucket_levels)
        paths = steps_up(found, _above(parent))
        subroot = parent.column("subroot")[0].as_py()
        return pa.table({"tree": nodes.column("tree"), "first": nodes.column("first"), "digest": nodes.column("digest"),
                         "subroot": pa.array([subroot] * len(paths), pa.string()),
                         "lefts": pa.array([[left for left, _ in path] for path in paths], pa.list_(pa.string())),
                         "rights": pa.array([[right for _, right in path] for path in paths], pa.list_(pa.string()))})

    for at in range(len(tiers) - 1, lowest, -1):
        nodes, width = tiers[at - 1], RUN ** (bucket_levels * at)
        tops = stored(nodes.select("tree", "first", "last", "n", "digest").groupBy("tree", _bucket(width))
                      .cogroup(tops.groupBy("tree", _bucket(width))).applyInArrow(down, PATHS), "manifest-paths")
    return tops


def audit(documents: DataFrame, presented: Column | None = None, bucket_levels: int = BUCKET_LEVELS) -> DataFrame:
    """Prove every row against the manifest of ``documents``.

    ``presented`` is the leaf digest of what a reader holds in place of the row (default: the row
    itself).  Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the
    digest of the row's siblings from its leaf up to the root, the root that follows from
    them and the presented leaf, and whether it is the manifest's.
    """
    spark = documents.sparkSession
    digests = documents.select("doc_id", "source", leaf_digest().alias("digest"), (leaf_digest() if presented is None else presented).alias("presented"))
    ordered = dense_positions(digests, [F.asc("source"), F.asc("doc_id"), F.asc("digest"), F.asc("presented")], "place")
    of_source = ordered.groupBy("source").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    sources = stored(dense_positions(of_source, [F.asc("source")], "tree"), "manifest-sources")
    n_sources, most = sources.agg(F.count(F.lit(1)), F.max("n")).first()
    if n_sources == 0:
        return spark.createDataFrame([], AUDIT)
    key = F.concat(F.lit("s"), "source")          # null stays apart from every name
    named = sources.select(F.coalesce(key, F.lit("")).alias("key"), "tree", "start", "n")
    leaves = (ordered.withColumn("key", F.coalesce(key, F.lit("")))
              .join(F.broadcast(named) if n_sources <= BROADCAST_ROWS else named, "key")
              .select("tree", (F.col("place") - F.col("start")).alias("first"), (F.col("place") - F.col("start")).alias("last"), "n",
                      "digest", "doc_id", "presented"))
    leaves = stored(leaves, "manifest-leaves")
    tiers = grow(leaves, most, bucket_levels)
    subroots = tiers[-1].select(F.lit(ALL_SOURCES).cast("long").alias("tree"), F.col("tree").alias("first"), F.col("tree").alias("last"),
                                F.lit(n_sources).cast("long").alias("n"), "digest")
    over = grow(subroots, n_sources, bucket_levels)
    root = over[-1].first()["digest"]
    summit = spark.createDataFrame([(ALL_SOURCES, 0, root, None, [], [])], PATHS)
    tops = (attach(over, summit, 0, bucket_levels)
            .select(F.col("first").alias("tree"), F.lit(0).cast("long").alias("first"), "digest", F.col("digest").alias("subroot"), "lefts", "rights"))
    paths = attach(tiers, tops, 1, bucket_levels)

    def prove(rows: pa.Table, parent: pa.Table) -> pa.Table:
        rows, found = _nodes(rows, bucket_levels)
        all_steps = steps_up(found, _above(parent))
        folded = [fold(leaf, steps) for leaf, steps in zip(rows.column("presented").to_pylist(), all_steps)]
        n = len(all_steps)
        return pa.table({"doc_id": rows.column("doc_id"), "leaf": rows.column("digest"),
                         "subroot": pa.array([parent.column("subroot")[0].as_py()] * n, pa.string()), "root": [root] * n,
                         "proof_sha256": [digest("".join(left + right for left, right in steps)) for steps in all_steps],
                         "folded_root": folded, "verified": [one == root for one in folded]})

    bucket = _bucket(RUN ** bucket_levels)
    return leaves.groupBy("tree", bucket).cogroup(paths.groupBy("tree", bucket)).applyInArrow(prove, AUDIT)


AUDIT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
