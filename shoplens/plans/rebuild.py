"""One rebuild run: every result recomputed from the interactions, in a new folder.

A run folder holds::

    factors/            ALS model, user and product dictionaries, history sizes
    interactions/       user_id, product_id: what the run was built from
    settings/           history_rule: the rule the run answers under
    recommendations/    text: user,p1,p2,p3
    similars-en-<stamp>.csv/   text: a,b for every passing pair
    neighbour_lists/    product_id, sims
    frequentpatterns/   text: [a,b] :: freq
    associationrules/   text: [a,b] => [c] :: confidence
    _manifest/          output, n_rows: written last, marks the run complete

A finished run is never changed: each run gets a fresh folder and writers refuse
existing paths.  After the manifest, the run is appended to the runs catalogue
``<runs_root>/_runs``, which is what readers consult to find the latest run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shoplens.config import DEFAULTS, Settings
from shoplens.operators.patterns import frequent_patterns
from shoplens.operators.ranking import recommend_all, recommend_for_requests
from shoplens.operators.similarity import (filter_by_support, lookup_similar, mirror_pairs,
                                           neighbour_lists, top_neighbours)
from shoplens.plans.export import write_itemsets, write_recommendations, write_rules, write_similar_pairs
from shoplens.plans.model_run import FactorBundle, train_bundle
from shoplens.session import run_stamp

MANIFEST_ORDER = ("recommendations", "similar_pairs", "itemsets", "rules", "history_sizes", "neighbour_lists")


def rebuild(interactions: DataFrame, runs_root: str, settings: Settings = DEFAULTS,
            data_as_of: _dt.datetime | None = None) -> DataFrame:
    """Recompute and write all results of ``interactions`` as a new run.

    Returns the manifest ``output, n_rows``.  Raises on empty input.
    """
    spark = interactions.sparkSession
    v = interactions.select("user_id", "product_id").persist(StorageLevel.MEMORY_AND_DISK)
    n = v.count()
    if n == 0:
        raise ValueError("cannot rebuild: there are no interactions")
    now = _dt.datetime.now(_dt.timezone.utc)
    stamp = run_stamp(now)
    run_id = f"{stamp}-{uuid.uuid4().hex[:8]}"
    run_dir = f"{runs_root.rstrip('/')}/run-{run_id}"

    bundle = train_bundle(v, settings)
    bundle.save(f"{run_dir}/factors")
    saved = FactorBundle.load(spark, f"{run_dir}/factors")
    v.write.mode("errorifexists").parquet(f"{run_dir}/interactions")
    (spark.createDataFrame([(settings.history_rule,)], "history_rule string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{run_dir}/settings"))

    recs = recommend_all(saved.model, saved.history, v, saved.user_dictionary, saved.product_dictionary,
                         settings.n_recommendations, settings.history_rule)
    rec_lines = write_recommendations(saved.history, recs, run_dir)

    passing = filter_by_support(v, settings.cooccurrence_support, settings.pair_split_products, n) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    pair_lines = write_similar_pairs(passing, run_dir, stamp)
    lists = neighbour_lists(top_neighbours(mirror_pairs(passing), settings.n_max_sims))
    lists.write.mode("errorifexists").parquet(f"{run_dir}/neighbour_lists")

    itemsets, rules = frequent_patterns(v, settings.min_support, settings.min_confidence, settings.fp_partitions)
    itemset_lines = write_itemsets(itemsets, run_dir)
    rule_lines = write_rules(rules, run_dir)

    counts = {
        "recommendations": rec_lines.count(),
        "similar_pairs": pair_lines.count(),
        "itemsets": itemset_lines.count(),
        "rules": rule_lines.count(),
        "history_sizes": saved.history.count(),
        "neighbour_lists": spark.read.parquet(f"{run_dir}/neighbour_lists").count(),
    }
    passing.unpersist()
    manifest = spark.createDataFrame([(k, int(counts[k])) for k in MANIFEST_ORDER], "output string, n_rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/_manifest")
    RunCatalog(spark, runs_root).record(run_id, run_dir, now, data_as_of)
    v.unpersist()
    return spark.read.parquet(f"{run_dir}/_manifest")


class RunCatalog:
    """The list of complete runs under a runs folder."""

    SCHEMA = "run_id string, run_dir string, finished_at timestamp, data_as_of timestamp_ntz"

    def __init__(self, spark: SparkSession, runs_root: str):
        self.spark = spark
        self.path = f"{runs_root.rstrip('/')}/_runs"

    def record(self, run_id: str, run_dir: str, finished_at: _dt.datetime,
               data_as_of: _dt.datetime | None) -> None:
        row = self.spark.createDataFrame([(run_id, run_dir, finished_at, data_as_of)], self.SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], self.SCHEMA)

    def latest_dir(self) -> str:
        top = self.runs().orderBy(F.desc("finished_at"), F.desc("run_id")).limit(1).collect()
        if not top:
            raise FileNotFoundError(f"no complete run recorded in {self.path}")
        return top[0]["run_dir"]


@dataclass
class SavedRun:
    """A complete run loaded back from its folder, without retraining."""

    run_dir: str
    bundle: FactorBundle
    neighbour_lists: DataFrame
    manifest: DataFrame
    interactions: DataFrame
    history_rule: str

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> "SavedRun":
        try:
            manifest = spark.read.parquet(f"{run_dir}/_manifest")
            bundle = FactorBundle.load(spark, f"{run_dir}/factors")
            lists = spark.read.parquet(f"{run_dir}/neighbour_lists")
            interactions = spark.read.parquet(f"{run_dir}/interactions")
            rule = spark.read.parquet(f"{run_dir}/settings").first()["history_rule"]
        except AnalysisException as err:
            raise RuntimeError(f"{run_dir} is not a complete run: {err}") from err
        found = {r["output"] for r in manifest.collect()}
        if found != set(MANIFEST_ORDER):
            raise RuntimeError(f"{run_dir} is not a complete run: manifest lists {sorted(found)}")
        return cls(run_dir, bundle, lists, manifest, interactions, rule)

    @classmethod
    def latest(cls, spark: SparkSession, runs_root: str) -> "SavedRun":
        return cls.load(spark, RunCatalog(spark, runs_root).latest_dir())

    def recommend(self, requests: DataFrame, rule: str | None = None) -> DataFrame:
        """Answer requests under the run's own history rule, or another one."""
        b = self.bundle
        return recommend_for_requests(b.model, requests, b.history, b.user_dictionary, b.product_dictionary,
                                      rule or self.history_rule, self.interactions)

    def similar(self, requests: DataFrame) -> DataFrame:
        return lookup_similar(requests, self.neighbour_lists)
