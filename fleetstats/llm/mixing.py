"""Mix sources to target weights by entropy balancing.

Every source gets a share of all words by its weight, at most `MAX_REPEAT` times its own
size. Documents then get rates, between 0 and `MAX_REPEAT` copies, that meet these word targets and
stay as close as possible to one copy each, in relative entropy summed over documents. In that solution
the odds of a document's rate are tilted exponentially by its words: odds = exp(m * words / scale) /
(MAX_REPEAT - 1), with one multiplier m per source. So most documents stay near one copy, and long ones
make up the difference. The multipliers minimise a convex dual. Its gradient and curvature are sums over
documents, which Spark takes anew for every Newton step, for all sources side by side.

Rates become whole copies by error diffusion: documents of a source, dealt into groups
of bounded size, take their rounded number of copies from the largest to the smallest,
handing on what rounding left over. So each group's words come within about one small
document of its share of the target, and a rerun takes the same documents.

Null and empty texts have size 0 and take no words. Null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.llm.common import saved, table, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEAT = 3
#: Most steps, and the relative distance to the targets that ends them.
NEWTON_STEPS = 60
TOLERANCE = 1e-9
#: Documents that one rounding group holds on average.
GROUP_DOCS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Per source: source, docs, source_size, target.

    Sources by code point, null last, take the weights in turn. What a source can't use
    because of the repeat limit goes to the others by weight. Sources are visited from
    the first to reach its limit to the last, so one pass settles who is limited.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))))
    weighted = totals.withColumn("w", weight).withColumn("most", F.col("source_size") * float(MAX_REPEAT))
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    unused = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    waiting = F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    ranked = weighted.select("*", (unused * F.col("w") / waiting >= F.col("most")).alias("limited"))
    free = lambda c: F.coalesce(F.sum(F.when(~F.col("limited"), c)).over(every), F.lit(0.0))
    given = F.sum("source_size").over(every) - F.coalesce(
        F.sum(F.when(F.col("limited"), F.col("most"))).over(every), F.lit(0.0)
    )
    target = F.when(F.col("limited"), F.col("most")).otherwise(given * F.col("w") / free(F.col("w")))
    return ranked.select("source", "docs", "source_size", target.cast("double").alias("target"))


def tilted_rate(multiplier: Column, words: Column) -> Column:
    """Copies of a document, from 0 to `MAX_REPEAT`; 1 for multiplier 0. `words` are relative to the source's scale."""
    return MAX_REPEAT / (1 + (MAX_REPEAT - 1) * F.exp(-multiplier * words))


def multipliers(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with scale and multiplier per source, found by Newton's method on the dual.

    Documents of equal size have equal rates, so steps run over the distinct sizes. A step that leaves the
    range known to hold the solution is replaced by its middle.
    """
    cases = saved(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size_counts")
    scales = cases.groupBy("source").agg((F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale"))
    share = F.least(F.col("target") / F.col("source_size"), F.lit(MAX_REPEAT * (1 - TOLERANCE)))
    t, c = targets.alias("t"), scales.alias("c")
    state = t.join(c, F.col("t.source").eqNullSafe(F.col("c.source"))).select(
        "t.*", "scale", F.ln(share * (MAX_REPEAT - 1) / (MAX_REPEAT - share)).alias("m"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(1.0).alias("error"),
    )
    for _ in range(NEWTON_STEPS):
        state = saved(_newton_step(cases, state), "multipliers")
        if (state.agg(F.max("error")).first()[0] or 0) < TOLERANCE:
            break
    return state.select("source", "docs", "source_size", "target", "scale", F.col("m").alias("multiplier"))


def _newton_step(cases: DataFrame, state: DataFrame) -> DataFrame:
    c, s = cases.alias("c"), state.alias("s")
    relative = F.col("size") / F.col("scale")
    rate = tilted_rate(F.col("m"), relative)
    words = F.col("n") * F.col("size") * rate
    # The dual's gradient is the distance to the target, its curvature the growth of the words with the multiplier.
    sums = (
        c.join(s, F.col("c.source").eqNullSafe(F.col("s.source")))
        .groupBy(*[F.col(f"s.{k}") for k in state.columns])
        .agg(F.sum(words).alias("taken"), F.sum(words * relative * (1 - rate / MAX_REPEAT)).alias("slope"))
    )
    short = F.col("taken") < F.col("target")
    low, high = F.when(short, F.col("m")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("m"))
    moved = sums.withColumns({"low": low, "high": high}).withColumn("next", F.col("m") + F.try_divide(F.col("target") - F.col("taken"), F.col("slope")))
    bounded = (F.col("low") > float("-inf")) & (F.col("high") < float("inf"))
    outward = F.when(F.col("high") == float("inf"), 2 * F.abs("m") + 1).otherwise(-2 * F.abs("m") - 1)
    safe = F.when(F.col("next").between(F.col("low"), F.col("high")) & (F.abs("next") <= 2 * F.abs("m") + 1), F.col("next"))
    error = F.abs(F.col("taken") / F.col("target") - 1)
    following = F.coalesce(safe, F.when(bounded, (F.col("low") + F.col("high")) / 2).otherwise(outward))
    settled = error < TOLERANCE
    return moved.select(
        "source", "docs", "source_size", "target", "scale", F.when(settled, F.col("m")).otherwise(following).alias("m"),
        "low", "high", error.alias("error"),
    )


def _copies(members: Column, multiplier: Column, scale: Column) -> Column:
    """Whole copies of each member (size, id), largest first, carrying the rounding error on."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))

    def deal(state: Column, x: Column) -> Column:
        rate = tilted_rate(multiplier, x["size"] / scale)
        wanted = state["owed"] + rate * x["size"]
        # Up to one copy from the rate, so that small documents make up for what rounding large ones left.
        low, high = F.greatest(F.floor(rate - 0.5), F.lit(0)), F.least(F.ceil(rate + 0.5), F.lit(MAX_REPEAT))
        n = F.when(x["size"] > 0, F.greatest(low, F.least(high, F.round(wanted / x["size"])))).otherwise(F.lit(0))
        return F.struct(
            (wanted - n * x["size"]).cast("double").alias("owed"),
            F.concat(state["copies"], F.array(n.cast("int"))).alias("copies"),
        )

    return F.aggregate(members, start, deal, lambda s: s["copies"])


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Rows (doc_id, source, size) to (doc_id, source, size, source_size, target, copies, taken)."""
    targets = source_targets(sizes, weights)
    rates = multipliers(sizes, targets).select(F.col("source").alias("of"), "scale", "multiplier")
    targets = targets.join(rates, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target",
        F.coalesce("scale", F.lit(1.0)).alias("scale"),
        F.coalesce("multiplier", F.lit(0.0)).alias("multiplier"),
        F.ceil(F.col("docs") / GROUP_DOCS).alias("groups"),
    )
    s, t = sizes.alias("s"), targets.alias("t")
    joined = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.doc_id", "s.source", "s.size", "source_size", "target", "scale", "multiplier",
        F.pmod(F.xxhash64("s.doc_id"), F.col("groups")).alias("part"),
    )
    groups = joined.groupBy("source", "part", "source_size", "target", "scale", "multiplier").agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("members")
    )
    dealt = groups.withColumn("copies", _copies(F.col("members"), F.col("multiplier"), F.col("scale")))
    pairs = F.explode(F.arrays_zip("members", "copies"))
    return dealt.select("source", "source_size", "target", pairs.alias("x")).select(
        F.col("x.members.doc_id").alias("doc_id"),
        "source",
        F.col("x.members.size").alias("size"),
        "source_size",
        "target",
        F.col("x.copies").alias("copies"),
        (F.col("x.copies") * F.col("x.members.size")).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as mixed: each as many times as it has copies, none for 0.

    Rows that share a doc_id all get the largest number of copies dealt to one of them.
    """
    plan = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("copies").alias("mix_copies"))
    joined = docs.join(plan, docs["doc_id"] == plan["mix_id"])
    times = F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("mix_copy")
    return joined.select(*[docs[c] for c in docs.columns], times).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sizes = saved(document_sizes(table(spark, data_dir, "documents")), "document_sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
