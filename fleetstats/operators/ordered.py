"""Running totals within a key along an order, without funnelling a large key into one task.

A window ``sum(w) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task. Callers therefore name *bands*: ascending functions of the
order, such as the day or a range of hours, that cut a large key into pieces.
Each piece accumulates on its own, and pieces behind others add the totals
before them. Pieces are told apart by values of the data alone, so the result
doesn't depend on how Spark places or repeats its work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING = "_running"


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    weight: str | None = None,
    bands: Sequence[Column] = (),
) -> DataFrame:
    """``df`` plus ``_running``: the inclusive running total of ``weight`` (default: rows) per key.

    ``order`` lists ascending sort expressions; rows equal on keys and order
    take consecutive positions in any order. ``bands`` must ascend with the
    order. Keys in several bands should be few, or have few bands: their
    pieces' offsets are broadcast.
    """
    amount = F.lit(1) if weight is None else F.col(weight)
    order_names = [f"_o{i}" for i in range(len(order))]
    band_names = [f"_b{i}" for i in range(len(bands))]
    named = zip([*order, *bands], [*order_names, *band_names], strict=True)
    tagged = df.select("*", *[c.alias(name) for c, name in named])
    so_far = Window.partitionBy(*keys, *band_names).orderBy(*order_names).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn(RUNNING, F.sum(amount).over(so_far).cast("long"))
    if not bands:
        return local.select(*df.columns, RUNNING)

    earlier = Window.partitionBy(*keys).orderBy(*band_names).rowsBetween(Window.unboundedPreceding, -1)
    match = [*keys, *band_names]
    offsets = (
        tagged.groupBy(*match)
        .agg(F.sum(amount).alias("_total"))
        .withColumn("_offset", F.sum("_total").over(earlier))
        .where("_offset > 0")
        .select(*[F.col(k).alias(f"_at_{k}") for k in match], "_offset")
    )
    same = F.lit(True)
    for k in match:
        same = same & F.col(k).eqNullSafe(F.col(f"_at_{k}"))
    total = F.col(RUNNING) + F.coalesce(F.col("_offset"), F.lit(0))
    return local.join(F.broadcast(offsets), same, "left").select(*df.columns, total.cast("long").alias(RUNNING))
