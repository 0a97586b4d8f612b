"""How loans move between stages of arrears from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The most days past due of stages 0 to 3; stage 4 is anything longer.
STAGE_ENDS = [0, 30, 60, 90]


def roll_rates(balances: dict[str, DataFrame]) -> DataFrame:
    """For each product and pair of stages in neighbouring months, the number of `moves` and their `share` of all from that stage.

    `balances` holds the monthly rows of each product.  A month with several rows counts once, with its
    longest delay, and a missing month makes no move.
    """
    months = None
    for product, rows in balances.items():
        own = rows.groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("days")).withColumn("product", F.lit(product))
        months = own if months is None else months.unionByName(own)
    stage = sum((F.col("days") > end).cast("int") for end in STAGE_ENDS)
    later = Window.partitionBy("product", "SK_ID_PREV").orderBy("MONTHS_BALANCE")  # one row for each month of a loan
    moves = months.select(
        "product",
        stage.alias("from_stage"),
        F.lead(stage).over(later).alias("to_stage"),
        (F.lead("MONTHS_BALANCE").over(later) - F.col("MONTHS_BALANCE")).alias("gap"),
    ).where("gap = 1")
    counted = moves.groupBy("product", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("product", "from_stage")))
