"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A source below its target is
taken whole as often as it fits, and the rest is a sample: each document gets a
random number, its odds are divided by the odds of being included, and the
documents are taken in the order of the results.  One that is longer than the
words still missing is passed over, so a long document does not end the sample.
The sample size is thus fixed while documents can have unequal odds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martspark.operators.lookup import broadcast_if_small

#: Documents of one source are counted in steps of about so many; single steps are put in order.
STEP_DOCUMENTS = 4096
#: The plan has a short row for each source; it is broadcast up to so many, so no source is one task's work.
MOST_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for a null text."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    # Only the first and the last part can be empty.
    outer = (words[0] == "").cast("long") + ((F.size(words) > 1) & (words[F.size(words) - 1] == "")).cast("long")
    return (F.size(words) - outer).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Targets for sources (columns source and source_size): columns target and share of the size.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by them.  A target stops at ``most_copies``
    times its source's size, and what is cut off goes to the others by weight,
    until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one short row for each source
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn]).checkpoint()
    level, limit = None, F.col("source_size") * most_copies
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        held = weighed.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit).otherwise(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("weight"),
        ).first()
        following = (held["all"] - held["full"]) / held["weight"] if held["weight"] else 0.0
        if level is not None and following <= level:
            break
        level = following
    target = F.least(F.col("weight") * F.lit(level), limit.cast("double"))
    return weighed.withColumn("target", target).drop("weight")


def _limits(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """From where on in a source's order which size is too long (columns __for and limits).

    Takes the documents with words (columns __source, rank and size) and the
    words to fill (columns __source and rest).  Whole steps are taken while
    their fitting documents fit together.  The step in which they no longer do
    is gone through one by one, and the search goes on behind it with the words
    that are left, until all that still fit do so together.
    """

    def limit(step: Column, value: Column, size: Column) -> Column:
        return F.struct(F.struct(step.alias("step"), value.alias("value")).alias("start"), size.alias("size"))

    def next_document(now: Column, document: Column) -> Column:
        fits = document["words"] <= now["gap"]
        longest = F.least(now["gap"], document["size"] - 1.0)
        passed = F.concat(now["limits"], F.array(limit(document["step"], document["value"], longest)))
        return F.when(document["size"] > now["longest"], now).otherwise(
            F.struct(
                F.when(fits, now["gap"] - document["words"]).otherwise(now["gap"]).alias("gap"),
                F.when(fits, now["longest"]).otherwise(longest).alias("longest"),
                F.when(fits, now["limits"]).otherwise(passed).alias("limits"),
            )
        )

    start = limit(F.lit(0).cast("long"), F.lit(0.0), F.col("rest"))
    state = plan.select(
        F.col("__source").alias("__for"), F.lit(-1).cast("long").alias("done"),
        F.struct(F.col("rest").alias("gap"), F.col("rest").alias("longest"), F.array(start).alias("limits")).alias("now"),
    )
    states = []
    while not state.isEmpty():
        states.append(state)
        fitting = drawn.join(broadcast_if_small(state, MOST_BROADCAST), F.col("__source").eqNullSafe(F.col("__for"))).filter(
            (F.col("rank.step") > F.col("done")) & (F.col("size") <= F.col("now.longest"))
        )
        by_step = fitting.groupBy("__for", "rank.step", "now.gap").agg(F.sum("size").alias("words"))
        reach = F.sum("words").over(Window.partitionBy("__for").orderBy("step"))
        full = (
            by_step.withColumn("reach", reach).filter("reach > gap")
            .groupBy("__for").agg(F.min(F.struct("step", F.col("reach") - F.col("words"))).alias("full"))
            .select(F.col("__for").alias("__of"), F.col("full.step").alias("full"), F.col("full.col2").alias("before"))
        )
        # Repeated rows have one rank and are taken or passed over together.
        together = (
            fitting.join(full, F.col("__for").eqNullSafe(F.col("__of")) & (F.col("rank.step") == F.col("full")))
            .groupBy("__for", "full", "before", "now", "rank").agg(F.min("size").alias("size"), F.sum("size").alias("words"))
        )
        ordered = F.sort_array(F.collect_list(F.struct("rank.step", "rank.value", "size", "words")))
        left = F.struct(
            (F.col("now.gap") - F.col("before")).alias("gap"), F.col("now.longest").alias("longest"),
            F.col("now.limits").alias("limits"),
        )
        after = F.least("then.gap", "then.longest")
        behind = limit(F.col("full") + 1, F.lit(0.0), after)
        state = (
            together.groupBy("__for", "full", "before", "now").agg(ordered.alias("documents"))
            .withColumn("then", F.aggregate("documents", left, next_document))
            .select(
                "__for", F.col("full").alias("done"),
                F.struct(
                    F.col("then.gap").alias("gap"), after.alias("longest"),
                    F.concat("then.limits", F.array(behind)).alias("limits"),
                ).alias("now"),
            )
            .checkpoint()
        )
    if not states:
        return state.select("__for", "now.limits")
    return (
        reduce(DataFrame.union, states).groupBy("__for")
        .agg(F.max_by("now.limits", "done").alias("limits")).checkpoint()
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most_copies: int = 3,
    seed: int = 17,
    short_words: int = 50,
    short_odds: float = 0.5,
) -> DataFrame:
    """``documents`` with columns size, source_size, target and copies, which replace these names.

    ``size`` counts the words of the text and ``copies`` says how often the mix
    takes the document, 0 to ``most_copies``.  Documents of fewer than
    ``short_words`` words have ``short_odds`` times the odds of the others of
    their source.  Documents are taken in random order, each one that fits into
    the words its source still lacks, until none is left that does.  The same
    rows give the same mix in any order.  Null sources form one source, null and
    empty texts have size 0 and are taken by their odds alone, and repeated rows
    are judged alike: where they do not fit together, the source is filled up
    with shorter documents.
    """
    # Inside a struct no column of the documents can clash with those needed here.
    sized = documents.select(
        F.struct(*documents.columns).alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size")
    )

    def ranked(rows: DataFrame) -> DataFrame:
        """Random odds divided by the document's own, brought to 0..1, and the step they fall into."""
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11)
        chance = (bits + 0.5) / float(1 << 53)
        own = F.when(F.col("size") < short_words, short_odds).otherwise(1.0)
        value = chance / (chance + (1 - chance) * own)
        return rows.withColumn("rank", F.struct(F.floor(value * F.col("steps")).alias("step"), value.alias("value")))

    slim = sized.select("doc_id", "source", "size").checkpoint()
    sizes = slim.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / STEP_DOCUMENTS).alias("steps")
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(ratio + 1e-9), F.lit(most_copies))
    plan = (
        source_targets(sizes, weights, most_copies)
        .withColumn("whole", whole)
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("part", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0))
        .withColumnRenamed("source", "__source")
        .checkpoint()
    )
    same = F.col("source").eqNullSafe(F.col("__source"))
    partly = broadcast_if_small(plan.filter("part > 0"), MOST_BROADCAST)
    drawn = ranked(slim.filter("size > 0").join(partly, same)).select("__source", "rank", "size")
    plan = plan.join(_limits(drawn, partly), F.col("__source").eqNullSafe(F.col("__for")), "left")
    plan = broadcast_if_small(plan, MOST_BROADCAST)

    names = [name for name in documents.columns if name not in ("size", "source_size", "target", "copies")]
    fits = F.forall("limits", lambda limit: (F.col("rank") < limit["start"]) | (F.col("size") <= limit["size"]))
    extra = F.when(F.col("part") > 0, F.when(F.col("size") > 0, fits).otherwise(F.col("rank.value") < F.col("part")))
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")
    taken = ranked(sized.join(plan, same, "left")).withColumn("copies", copies.cast("int"))
    return taken.select(
        *(F.col("document")[name].alias(name) for name in names), "size", "source_size", "target", "copies"
    )
