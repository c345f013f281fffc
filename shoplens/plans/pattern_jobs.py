"""Frequent itemset and association rule jobs over baskets of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.patterns import frequent_patterns, order_itemsets
from shoplens.plans.common import V_SQL, interactions_sql, view_interactions
from shoplens.plans.export import write_itemsets, write_rules
from shoplens.session import new_work_dir, stored
from shoplens.sources.tables import read_table


def view_patterns(spark: SparkSession, tables_dir: str, min_support: float = 0.4,
                  min_confidence: float = 0.7, event_type: str = "view"):
    v = stored(view_interactions(spark, tables_dir, event_type), "interactions")
    return frequent_patterns(v, min_support, min_confidence)


def run_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.4) -> DataFrame:
    return view_patterns(spark, tables_dir, min_support)[0]


def run_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.4,
                          min_confidence: float = 0.7) -> DataFrame:
    return view_patterns(spark, tables_dir, min_support, min_confidence)[1]


def run_order_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.4) -> DataFrame:
    return order_itemsets(view_patterns(spark, tables_dir, min_support)[0])


def run_write_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.4) -> DataFrame:
    return write_itemsets(view_patterns(spark, tables_dir, min_support)[0], new_work_dir(spark, "itemsets"))


def run_write_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.4,
                    min_confidence: float = 0.7) -> DataFrame:
    rules = view_patterns(spark, tables_dir, min_support, min_confidence)[1]
    return write_rules(rules, new_work_dir(spark, "rules"))


def run_addtocart_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.4) -> DataFrame:
    return view_patterns(spark, tables_dir, min_support, event_type="addtocart")[0]


def order_baskets(lineitem: DataFrame, part: DataFrame, attribute: str) -> DataFrame:
    """(order, part attribute) rows: the baskets of one order's part types or brands."""
    return (lineitem.select("l_orderkey", "l_partkey")
            .join(part.select(F.col("p_partkey").alias("l_partkey"), F.col(attribute).alias("product_id"))
                  .where(F.col("product_id").isNotNull()), "l_partkey")
            .select(F.col("l_orderkey").alias("user_id"), "product_id").distinct())


def _order_patterns(spark, tables_dir, attribute, min_support, min_confidence=0.5):
    rows = stored(order_baskets(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"),
                                attribute), "order-baskets")
    return frequent_patterns(rows, min_support, min_confidence)


def run_type_basket_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    return _order_patterns(spark, tables_dir, "p_type", min_support)[0]


def run_type_basket_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.1,
                          min_confidence: float = 0.5) -> DataFrame:
    return _order_patterns(spark, tables_dir, "p_type", min_support, min_confidence)[1]


def run_brand_basket_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.05) -> DataFrame:
    return _order_patterns(spark, tables_dir, "p_brand", min_support)[0]


def itemsets_ctes(min_support: float) -> str:
    """CTEs over relation ``b(bid, item)`` ending in ``fi(items, freq)``.

    Each basket's subsets of individually frequent items are listed by a
    recursive CTE and counted; ``items`` are sorted lists.
    """
    return f"""nb AS (SELECT count(DISTINCT bid) AS n FROM b),
mc AS (SELECT CAST(ceil(CAST({float(min_support)!r} AS DOUBLE) * CAST(n AS DOUBLE)) AS BIGINT) AS m FROM nb),
f1 AS (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT greatest(m, 1) FROM mc)),
bf AS (SELECT DISTINCT bid, item FROM b JOIN f1 USING (item)),
subsets(bid, items, last) AS (
    SELECT bid, [item], item FROM bf
    UNION ALL
    SELECT s.bid, list_append(s.items, bf.item), bf.item
    FROM subsets s JOIN bf ON bf.bid = s.bid AND bf.item > s.last
),
fi AS (
    SELECT items, count(*) AS freq FROM subsets GROUP BY items
    HAVING count(*) >= (SELECT greatest(m, 1) FROM mc)
)"""


def rules_ctes(min_confidence: float) -> str:
    """CTEs over ``fi`` ending in ``ar(antecedent, consequent, confidence)``."""
    return f"""cand AS (
    SELECT fi.items, fi.freq, y.item AS consequent, list_filter(fi.items, lambda x: x <> y.item) AS antecedent
    FROM fi, (SELECT items AS its, unnest(items) AS item FROM fi) y
    WHERE len(fi.items) >= 2 AND y.its = fi.items
),
ar AS (
    SELECT cand.antecedent, [cand.consequent] AS consequent,
           CAST(cand.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) AS confidence
    FROM cand JOIN fi a ON a.items = cand.antecedent
    WHERE CAST(cand.freq AS DOUBLE) / CAST(a.freq AS DOUBLE) >= {float(min_confidence)!r}
)"""


VIEW_BASKETS_SQL = f"{V_SQL}, b AS (SELECT user_id AS bid, product_id AS item FROM v)"
CART_BASKETS_SQL = f"{interactions_sql('AddToCartEvent')}, b AS (SELECT user_id AS bid, product_id AS item FROM v)"


def order_baskets_sql(attribute: str) -> str:
    return f"""b AS (
    SELECT DISTINCT l.l_orderkey AS bid, p.{attribute} AS item
    FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey WHERE p.{attribute} IS NOT NULL
)"""


FREQUENT_ITEMSETS_SQL = f"WITH RECURSIVE {VIEW_BASKETS_SQL}, {itemsets_ctes(0.4)} SELECT items, freq FROM fi"
ASSOCIATION_RULES_SQL = (f"WITH RECURSIVE {VIEW_BASKETS_SQL}, {itemsets_ctes(0.4)}, {rules_ctes(0.7)} "
                         "SELECT antecedent, consequent, confidence FROM ar")
ORDER_ITEMSETS_SQL = (f"WITH RECURSIVE {VIEW_BASKETS_SQL}, {itemsets_ctes(0.4)} "
                      "SELECT items, freq, CAST(len(items) AS INTEGER) AS size FROM fi")
WRITE_ITEMSETS_SQL = (f"WITH RECURSIVE {VIEW_BASKETS_SQL}, {itemsets_ctes(0.4)} "
                      "SELECT '[' || array_to_string(items, ',') || '] :: ' || CAST(freq AS VARCHAR) AS line FROM fi")
WRITE_RULES_SQL = (f"WITH RECURSIVE {VIEW_BASKETS_SQL}, {itemsets_ctes(0.4)}, {rules_ctes(0.7)} "
                   "SELECT '[' || array_to_string(list_sort(antecedent), ',') || '] => [' || consequent[1] || '] :: ' "
                   "|| CAST(confidence AS VARCHAR) AS line FROM ar")
ADDTOCART_ITEMSETS_SQL = f"WITH RECURSIVE {CART_BASKETS_SQL}, {itemsets_ctes(0.4)} SELECT items, freq FROM fi"
TYPE_BASKET_ITEMSETS_SQL = (f"WITH RECURSIVE {order_baskets_sql('p_type')}, {itemsets_ctes(0.1)} "
                            "SELECT items, freq FROM fi")
TYPE_BASKET_RULES_SQL = (f"WITH RECURSIVE {order_baskets_sql('p_type')}, {itemsets_ctes(0.1)}, {rules_ctes(0.5)} "
                         "SELECT antecedent, consequent, confidence FROM ar")
BRAND_BASKET_ITEMSETS_SQL = (f"WITH RECURSIVE {order_baskets_sql('p_brand')}, {itemsets_ctes(0.05)} "
                             "SELECT items, freq FROM fi")
