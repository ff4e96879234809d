"""Quality rules: fixed base checks, then a learned decision list.

The list is learned by sequential covering. One rule at a time, a conjunction of
thresholds on text statistics grows until it covers almost only low-quality documents,
is pruned on held-back labels, and is kept if it is precise enough; the documents it
covers then leave the training rows. The result is an ordered Spark CASE expression
that anybody can read, and applying it needs one scan and no shuffle.

Null and empty texts have zero words and fail the base checks. Without labels the list
is empty, and only the base checks decide.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.llm.common import let, saved, table, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Labelled documents used to learn the list: a pseudo-random choice by hash of the id.
MAX_LABELLED = 20_000


def _repeat_words(w: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(
                F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
            )

        def total(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(ordered, positions), total)
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(windows, covered))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the base checks and the learned rules look at."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
            count(r"\p{Lu}").alias("n_upper"),
            count(r"[!?]").alias("n_marks"),
        ),
    )


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (s["n_repeat_words"] * 100 > s["n_words"] * MAX_REPEAT_PERCENT)


def features(s: Column) -> dict[str, Column]:
    """Length-independent measures the learned conditions compare with thresholds."""
    per_word = lambda c: s[c] / F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "marks_per_word": per_word("n_marks"),
        "upper_share": s["n_upper"] / F.greatest(s["word_chars"], F.lit(1)),
        "mean_word_length": per_word("word_chars"),
        "repeat_share": per_word("n_repeat_words"),
        "duplicate_lines_per_word": per_word("n_dup_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if above, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value, limit = values[self.feature], F.lit(self.threshold)
        return value > limit if self.above else value <= limit


Rule = tuple[Condition, ...]


def rejected_by(rules: list[Rule], values: dict[str, Column]) -> Column:
    """Number (from 1) of the first rule that fires, or 0: the decision list as one CASE expression."""
    out = F
    for k, rule in enumerate(rules, 1):
        out = out.when(_all(rule, values), F.lit(k))
    return out.otherwise(F.lit(0)) if rules else F.lit(0)


def _all(rule: Rule, values: dict[str, Column]) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column(values)
    return out


def learn_rules(
    labelled: DataFrame,
    names: list[str],
    max_rules: int = 8,
    max_conditions: int = 4,
    min_precision: float = 0.95,
    cuts: int = 16,
) -> list[Rule]:
    """Learn a decision list from rows (names..., bad boolean, holdout boolean).

    Candidate thresholds lie halfway between neighbours among `cuts` quantiles of each
    feature within each class, which leaves both classes a margin. Each step asks Spark for one small table, the
    number of good and bad rows for every feature and threshold interval.
    """
    points = [k / (cuts + 1) for k in range(1, cuts + 1)]
    quantiles = labelled.groupBy("bad").agg(
        *[F.percentile_approx(n, F.array(*map(F.lit, points)), 1000).alias(n) for n in names]
    )
    found = quantiles.collect()
    seen = {n: sorted({v for r in found for v in r[n] or ()}) for n in names}
    limits = {n: [(a + b) / 2 for a, b in itertools.pairwise(v)] for n, v in seen.items()}
    if len(found) < 2:
        return []
    band = lambda n: F.size(F.filter(F.array(*map(F.lit, limits[n])).cast("array<double>"), lambda x: x < F.col(n)))
    cells = (
        labelled.groupBy(*[band(n).alias(n) for n in names], "bad", "holdout").agg(F.count("*").alias("rows")).cache()
    )

    def inside(rule: list[tuple[str, bool, int]], negate: bool = False) -> Column:
        out = F.lit(True)
        for name, above, k in rule:
            out = out & (F.col(name) > k if above else F.col(name) <= k)
        return ~out if negate else out

    def best_addition(rows: DataFrame, rule: list) -> tuple | None:
        """The condition with the highest information gain over the rows the rule covers."""
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("band")) for n in names]))
        table_ = (
            rows.where(inside(rule))
            .select(pairs.alias("p"), "bad", "rows")
            .groupBy("p.name", "p.band")
            .agg(F.sum(F.when(F.col("bad"), F.col("rows")).otherwise(0)).alias("p"), F.sum("rows").alias("t"))
            .collect()
        )
        of = {n: {r["band"]: (r["p"], r["t"]) for r in table_ if r["name"] == n} for n in names}
        p0, t0 = (sum(x[i] for x in of[names[0]].values()) for i in (0, 1))
        if not p0 or p0 == t0:
            return None
        best = (0.0, None)
        for n in names:
            for k in range(len(limits[n])):
                low = [sum(x[i] for b, x in of[n].items() if b <= k) for i in (0, 1)]
                for above, (p, t) in ((False, low), (True, (p0 - low[0], t0 - low[1]))):
                    if p and t < t0:
                        gain = p * (math.log2(p / t) - math.log2(p0 / t0))
                        best = max(best, (gain, (n, above, k)), key=lambda x: x[0])
        return best[1]

    def hits(rows: DataFrame, rules: list[list]) -> list[tuple[int, int]]:
        """Bad rows and all rows that each rule covers."""
        sums = [
            F.sum(F.when(inside(r) & on, F.col("rows")).otherwise(0)) for r in rules for on in (F.col("bad"), F.lit(True))
        ]
        got = [x or 0 for x in rows.agg(*sums).first()]
        return list(zip(got[::2], got[1::2], strict=True))

    rules: list[list] = []
    left = cells
    while len(rules) < max_rules:
        rule: list = []
        while len(rule) < max_conditions and (more := best_addition(left.where(~F.col("holdout")), rule)):
            rule.append(more)
        if not rule:
            break
        prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
        scores = hits(left.where("holdout"), prefixes)
        worth = [(2 * p - t) / t if t else -1.0 for p, t in scores]
        k = max(range(len(prefixes)), key=lambda i: worth[i])
        if not scores[k][1] or scores[k][0] < min_precision * scores[k][1]:
            break
        rules.append(prefixes[k])
        left = left.where(inside(prefixes[k], negate=True))
    cells.unpersist()
    return [tuple(Condition(n, above, float(limits[n][k])) for n, above, k in r) for r in rules]


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the decision list from `labels` (doc_id, quality; 0 is low) of `docs`.

    At most `max_labelled` labels are used, so the join with the texts can broadcast them.
    """
    order = F.xxhash64("doc_id")
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .orderBy(order, "doc_id")
        .limit(max_labelled)
        .select(F.col("doc_id").alias("id"), "bad", (F.pmod(order, F.lit(3)) == 0).alias("holdout"))
    )
    own = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
    # Written first, as Spark would otherwise test every text before the join picks the labelled ones.
    measured = saved(own.select(text_statistics(F.col("text")).alias("s"), "bad", "holdout"), "labelled_statistics")
    measured = measured.where(~base_failed(F.col("s")))
    values = features(F.col("s"))
    return learn_rules(measured.select(*[c.alias(n) for n, c in values.items()], "bad", "holdout"), list(values))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: doc_id, its statistics, base_failed, the rule that rejects it (0: none), kept."""
    s = F.col("s")
    return (
        docs.select("doc_id", text_statistics(F.col("text")).alias("s"))
        .select("doc_id", "s.*", base_failed(s).alias("base_failed"), rejected_by(rules, features(s)).alias("rule"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base checks and the decision list, with all their columns."""
    return docs.where(
        let(text_statistics(F.col("text")), lambda s: ~base_failed(s) & (rejected_by(rules, features(s)) == 0))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the list from the labelled documents and judge every document."""
    docs = table(spark, data_dir, "documents")
    return judge(docs, fit(docs, table(spark, data_dir, "labels")))
