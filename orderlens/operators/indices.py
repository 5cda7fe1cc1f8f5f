"""Product indices: popularity, revenue per unit and penetration of a region.

popularity       = product quantity / quantity of all products
revenue per unit = product sales / product quantity
penetration      = (product's share of a region's sales) / (product's share of all sales)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, ratio


def item_popularity_index(lines: DataFrame) -> DataFrame:
    counted = lines.where(F.col("product_code").isNotNull() & F.col("quantity_ordered").isNotNull())
    total = counted.agg(F.sum("quantity_ordered").alias("q")).first()["q"]
    return counted.groupBy("product_code").agg(
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity")
    ).select("product_code", "total_quantity", ratio("total_quantity", F.lit(total)).alias("popularity_index"))


def revenue_per_unit(lines: DataFrame) -> DataFrame:
    agg = lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        money_sum("sales").alias("total_sales"),
        F.sum("quantity_ordered").cast("bigint").alias("total_quantity"),
    )
    return agg.select("*", ratio("total_sales", "total_quantity").alias("revenue_per_unit"))


def item_penetration_index(lines: DataFrame, region: str = "territory") -> DataFrame:
    """Per (region, product): the two shares and their ratio. Null region is a region of its own.

    Region and product totals are re-aggregated from the (region, product) sums,
    which are small, instead of rescanning the lines.
    """
    counted = lines.where(F.col("product_code").isNotNull() & F.col("sales").isNotNull())
    total = counted.agg(F.sum("sales").alias("t")).first()["t"]
    pair = counted.groupBy(region, "product_code").agg(F.sum("sales").alias("s"))
    region_total = F.sum("s").over(Window.partitionBy(region))
    product_total = F.sum("s").over(Window.partitionBy("product_code"))
    shares = pair.select(
        region, "product_code",
        ratio("s", region_total).alias(f"{region}_share"),
        ratio(product_total, F.lit(total)).alias("overall_share"),
    )
    return shares.select("*", ratio(f"{region}_share", "overall_share").alias("penetration_index"))
