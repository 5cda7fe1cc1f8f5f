"""Products ordered together, and what to offer next because of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import ratio
from orderlens.operators.quality import name_key

# Baskets with more products are paired block by block.
BLOCK_PRODUCTS = 64
# Customers scored in one group, and counts of product pairs that a group holds as a matrix.
GROUP_CUSTOMERS = 20_000
GROUP_PAIRS = 1 << 24
_SCORES = "name_key string, product_code string, score bigint"


def _baskets(items: DataFrame, basket: str) -> DataFrame:
    """(basket, products): the distinct products of each basket, in order."""
    return items.groupBy(basket).agg(F.array_sort(F.collect_set("product_code")).alias("products"))


def _pairs(baskets: DataFrame, basket: str, block: int) -> DataFrame:
    """(product_a, product_b, baskets): in how many baskets two products, a before b, lie together.

    Baskets are paired where they lie. Only one of more than ``block`` products is dealt out:
    each block of its products is paired with itself and all products after it, so no task
    builds all pairs of one basket. Pairs are counted where they are built before they are shuffled.
    """
    size = F.size("products")
    small = baskets.where(size <= block).select("products")
    large = baskets.where(size > block).withColumn("start", F.explode(F.sequence(F.lit(1), size, F.lit(block)))).select(
        basket, "start", F.slice("products", F.col("start"), size).alias("products")).repartition(basket, "start").select("products")
    first = small.unionByName(large).select("products", F.posexplode(F.slice("products", 1, block)).alias("place", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("place") + 2, size)).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def products_bought_together(lines: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share an order, with support, confidences and lift.

    A basket is the set of products of one order number; rows without a product don't count.
    """
    sales = lines.where(F.col("product_code").isNotNull()).select("order_number", "product_code")
    items = sales.distinct()
    together = _pairs(_baskets(sales, "order_number"), "order_number", block).withColumnRenamed("baskets", "n_orders")

    sold = items.groupBy("product_code").count()
    baskets = items.select("order_number").distinct().count()
    with_a = sold.select(F.col("product_code").alias("product_a"), F.col("count").alias("n_a"))
    with_b = sold.select(F.col("product_code").alias("product_b"), F.col("count").alias("n_b"))
    confidence = ratio("n_orders", "n_a")
    return together.join(with_a, "product_a").join(with_b, "product_b").select(
        "product_a", "product_b", "n_orders", ratio("n_orders", F.lit(baskets)).alias("support"),
        confidence.alias("confidence_ab"), ratio("n_orders", "n_b").alias("confidence_ba"),
        F.try_divide(confidence, ratio("n_b", F.lit(baskets))).alias("lift"))


def _best_offers(offers: int):
    """Scores a group of customers: the rows of the pair matrix that belong to a customer's products are added up."""
    def best(customers: pa.Table, beside: pa.Table) -> pa.Table:
        # Products offered here count as owned ones too: some go only with products of other blocks.
        owned = pa.chunked_array([*beside["owned"].chunks, *beside["product_code"].chunks], pa.string()).unique()
        codes = beside["product_code"].unique()
        codes = codes.take(pc.sort_indices(codes))  # equal scores go by product code
        counts = np.zeros((len(owned), len(codes)), np.int64)
        counts[pc.index_in(beside["owned"], owned).to_numpy(), pc.index_in(beside["product_code"], codes).to_numpy()] = beside["baskets"].to_numpy()

        customers = customers.combine_chunks()
        items = pa.table({"customer": pc.list_parent_indices(customers["products"]), "product_code": pc.list_flatten(customers["products"])})
        items = items.filter(pc.is_in(items["product_code"], owned))
        rows = pc.index_in(items["product_code"], owned).to_numpy()
        has = pc.fill_null(pc.index_in(items["product_code"], codes), -1).to_numpy()
        known, customer = np.unique(items["customer"].to_numpy(), return_inverse=True)
        names = customers["name_key"].take(pa.array(known))
        starts = np.searchsorted(customer, np.arange(len(names) + 1))
        step = max(1, (GROUP_PAIRS >> 4) // max(1, len(codes)))  # rows of the matrix added up at once
        found, first = [], 0
        while first < len(names):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + step, "right")) - 1)
            part = slice(starts[first], starts[last])
            scores = np.add.reduceat(counts[rows[part]], starts[first:last] - starts[first], axis=0)
            bought = has[part] >= 0
            scores[customer[part][bought] - first, has[part][bought]] = 0
            top = np.argsort(-scores, axis=1, kind="stable")[:, :offers]
            who, place = np.nonzero(np.take_along_axis(scores, top, 1))
            found.append((who + first, top[who, place], scores[who, top[who, place]]))
            first = last
        who, what, score = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pa.table({"name_key": names.take(pa.array(who)), "product_code": codes.take(pa.array(what)), "score": score})
    return best


def next_product_offers(lines: DataFrame, offers: int = 5, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(name_key, offer_rank, product_code, score, n_buyers): what to offer each customer next.

    A product that the customer never bought scores, for everyone who bought it, the number of
    products that the two have in common. That equals the sum, over the customer's own products,
    of the customers who bought both, so customers are never compared with each other: the
    pairs of products are counted once, and each customer adds up those of its products, as
    rows of a matrix.
    Names that differ only in case, spacing or Unicode form are one customer. Products that
    nobody alike bought are not offered.
    """
    named = lines.where("customer_name is not null and product_code is not null").select(
        name_key("customer_name").alias("name_key"), "product_code")
    customers = _baskets(named, "name_key").checkpoint()
    pairs = _pairs(customers, "name_key", block)
    buyers = customers.select(F.explode("products").alias("product_code")).groupBy("product_code").agg(F.count(F.lit(1)).alias("n_buyers"))
    beside = pairs.select(F.col("product_a").alias("owned"), F.col("product_b").alias("product_code"), "baskets").unionByName(
        pairs.select(F.col("product_b").alias("owned"), F.col("product_a").alias("product_code"), "baskets")).checkpoint()
    # Each group of customers meets each block of offered products once, with all pairs of that block.
    products = buyers.count()
    groups = customers.count() // GROUP_CUSTOMERS + 1
    blocks = products * products // GROUP_PAIRS + 1

    def all_of(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = customers.withColumn("group", F.pmod(F.xxhash64("name_key"), F.lit(groups)).cast("int")).withColumn("block", all_of(blocks))
    offered = beside.withColumn("block", F.pmod(F.xxhash64("product_code"), F.lit(blocks)).cast("int")).withColumn("group", all_of(groups))
    scored = asking.groupBy("group", "block").cogroup(offered.groupBy("group", "block")).applyInArrow(_best_offers(offers), _SCORES)
    best = Window.partitionBy("name_key").orderBy(F.desc("score"), "product_code")
    return scored.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= offers).join(
        buyers, "product_code").select("name_key", "offer_rank", "product_code", "score", "n_buyers")
