"""What changed in a product's yearly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import MONEY


def sales_change_price_volume(lines: DataFrame) -> DataFrame:
    """Each product's change in yearly sales, split into what quantity and what price brought.

    The volume effect is the change in quantity at last year's average price, rounded to cents
    half away from zero in whole numbers; the rest is the price effect. A product new or gone
    in a year has no price to compare, so its whole change is volume. A year's sums serve both
    that year and the next, so nothing is joined.
    """
    counted = lines.dropna(subset=["product_code", "sales", "quantity_ordered", "order_date"])
    yearly = counted.groupBy("product_code", F.year("order_date").alias("year_id")).agg(
        F.sum("sales").cast(MONEY).alias("sales"), F.sum("quantity_ordered").alias("quantity")).checkpoint()
    years = yearly.agg(F.min("year_id").alias("first"), F.max("year_id").alias("last")).first()
    none = F.lit(0).cast(MONEY), F.lit(0).cast("long")
    own = F.col("sales"), F.col("quantity")

    def year(shift: int, now: tuple, before: tuple) -> F.Column:
        return F.struct((F.col("year_id") + shift).alias("year_id"), now[0].alias("s1"), now[1].alias("q1"), before[0].alias("s0"), before[1].alias("q0"))

    compared = (
        yearly.select("product_code", F.inline(F.array(year(0, own, none), year(1, none, own))))
        .where((F.col("year_id") > F.lit(years["first"])) & (F.col("year_id") <= F.lit(years["last"])))
        .groupBy("product_code", "year_id").agg(*[F.sum(c).alias(c) for c in ("s1", "q1", "s0", "q0")])
    )
    sized = compared.withColumns({
        "sales_change": (F.col("s1") - F.col("s0")).cast(MONEY),
        "cents": F.expr("cast(s0 * 100 as decimal(20,0)) * cast(q1 - q0 as decimal(17,0))"),
        "per": F.expr("cast(abs(q0) as decimal(18,0))"),
    })
    # Adding half the divisor before dividing rounds half away from zero; "div" drops the rest.
    whole = F.expr("cast((abs(cents) * 2 + per) div (per * 2) as decimal(20,0)) / 100")
    volume = F.when((F.col("cents") < 0) != (F.col("q0") < 0), -whole).otherwise(whole).cast(MONEY)
    volume = F.when((F.col("q1") == 0) | (F.col("q0") == 0), F.col("sales_change")).otherwise(volume)
    return sized.withColumn("volume_effect", volume).select(
        "product_code", "year_id", "sales_change", "volume_effect",
        (F.col("sales_change") - F.col("volume_effect")).cast(MONEY).alias("price_effect"))
