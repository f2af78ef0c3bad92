"""Groups of similar items: linking within buckets, and distributed union-find."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Items of a bucket with so many at most are compared one by one.
SMALL_BUCKET = 8
#: A table of a few numbers a row is broadcast up to so many rows, some tens of MB.
BROADCAST_ROWS = 1_000_000
#: Rows of two numbers that one partition holds, a few MB.
PARTITION_ROWS = 250_000
#: Words of 64 bits in the bit map of a set.
WORDS = 16


def written_once(narrow: DataFrame) -> DataFrame:
    """``narrow`` from the checkpoint folder, to be broadcast by joins if its rows are few.

    It must have numbers only.  Joins with a larger one shuffle both sides.
    """
    narrow = narrow.checkpoint()
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def _either_way(edges: DataFrame, one: Column, other: Column) -> DataFrame:
    """Two rows for each edge, without a union, so that the partitions stay as they are."""
    return edges.select(F.inline(F.array(one, other)))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a and b, one row for each link).

    Returns node and component, the smallest node of each component; that
    smallest node has a row too.  Alternating large and small stars hang every
    node on a smaller neighbour until all hang on the smallest.  Each node's
    smallest neighbour is an aggregate that Spark combines before the shuffle,
    so a node with very many links is no burden.  Every round is written to the
    checkpoint folder, in as many partitions as its edges need: where one is
    enough, a round shuffles nothing.  Few components are broadcast by joins.
    """

    def named(one: str, other: str, *names: str) -> Column:
        return F.struct(*(F.col(column).alias(name) for column, name in zip((one, other), names, strict=True)))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    edges = (
        links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct().checkpoint()
    )
    before, now = None, state(edges)
    while before != now:
        parts = 1 + now[0] // PARTITION_ROWS
        both = _either_way(edges.coalesce(parts), named("high", "low", "node", "other"), named("low", "high", "node", "other"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        large = (
            both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).filter("high <> low").distinct()
            .coalesce(parts)
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").coalesce(parts)
        edges = (
            _either_way(small, named("high", "least", "high", "low"), named("low", "least", "high", "low"))
            .filter("high <> low").distinct().checkpoint()
        )
        before, now = now, state(edges)
    members = _either_way(edges, named("high", "low", "node", "component"), named("low", "low", "node", "component")).distinct()
    return F.broadcast(members) if 2 * now[0] <= BROADCAST_ROWS else members


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float, set_of: Callable[[Column], Column]) -> DataFrame:
    """The pairs (columns a and b) whose sets share at least ``similarity`` of their union.

    ``inline`` makes both sets once for each pair, and leaves the comparison to generated code.
    """
    pair = F.struct(set_of(F.col("left")).alias("one"), set_of(F.col("right")).alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("set").alias("right")), "b")
        .select("a", "b", F.inline(F.array(pair)))
        .filter(both >= similarity * F.size(F.array_union("one", "other")))
        .select("a", "b")
    )


def _stars(members: DataFrame, rank: str = "node") -> DataFrame:
    """Each bucket's items paired with the one of the lowest rank (columns a and b)."""
    first = members.groupBy("bucket").agg(F.min(F.struct(rank, F.col("node").alias("b"))).alias("first"))
    first = first.select("bucket", "first.b")
    return members.join(first, "bucket").filter("node <> b").select(F.col("node").alias("a"), "b").distinct()


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _largest_groups(named: DataFrame) -> DataFrame:
    """For each bucket that holds several groups, its largest one."""
    return (
        named.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        .groupBy("bucket").agg(
            F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("groups"), F.sum("size").alias("held")
        )
        .filter("groups > 1").select("bucket", F.col("top.component").alias("largest"), "held")
    )


def _between_groups(named: DataFrame) -> DataFrame:
    """The pairs of items that share a bucket and are in different groups; for small buckets only."""
    one, other = (
        named.select("bucket", F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("a", "b")
    )
    return one.join(other, "bucket").filter("of_a <> of_b and a < b").select("a", "b").distinct()


def _rare_elements(sets: DataFrame, similarity: float) -> DataFrame:
    """Buckets (columns node, bucket, size, at) such that similar sets always share one.

    Two sets that share ``similarity`` of their union agree in one of the
    rarest elements of each, as many as may be missing from the other and one
    more.  Elements that no other set has come first and need no bucket.  ``at``
    is the element's place among its set's elements, from the rarest on.
    """
    each = sets.select("node", F.size("set").alias("size"), F.explode("set").alias("element"))
    shared = each.groupBy("element").agg(F.count("*").alias("held")).filter("held > 1")
    needed = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    return (
        each.join(shared, "element").groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.struct("held", "element"))).alias("rarest"))
        .withColumn("alone", F.col("size") - F.size("rarest"))
        .withColumn("count", F.greatest(F.lit(0), needed - F.col("alone")).cast("int"))
        .select("node", "size", "alone", F.posexplode(F.slice("rarest", F.lit(1), F.col("count"))).alias("at", "rare"))
        .select("node", "size", (F.col("alone") + F.col("at") + 1).alias("at"), F.col("rare.element").alias("bucket"))
    )


def _bit_maps(sets: DataFrame) -> DataFrame:
    """A bit map of each set, in the columns ``bits_0`` and so on: each element flips a bit.

    Aggregates of numbers only run as generated code, so this is apart from the lists of elements.
    """
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(element, 4), 64) as int))")
    return sets.select("node", F.explode("set").alias("element")).groupBy("node").agg(*(
        F.coalesce(F.bit_xor(F.when(F.pmod("element", F.lit(WORDS)) == word, bit)), F.lit(0)).alias(f"bits_{word}")
        for word in range(WORDS)
    ))


def group_similar(
    members: DataFrame,
    sets_of: Callable[[DataFrame], DataFrame],
    similarity: float,
    set_of: Callable[[Column], Column] = lambda held: held,
) -> DataFrame:
    """Components of the items that share a bucket and are similar.

    ``members`` has the columns node and bucket.  ``sets_of`` takes nodes
    (column node) and returns their sets of hashes (columns node and
    set), or something shorter that ``set_of`` turns into the set.  Returns node
    and component for every node with a similar one.

    Every item of a bucket is first compared with one of them: the one that
    shares its buckets with the most others, as the common origin of many near
    copies does.  That joins most groups with one comparison for each item.
    Where a small bucket still holds several groups, the items of different
    groups are compared one by one.  Those of larger buckets are compared by an
    exact set join: only sets that share one of their rarest elements are
    looked at, and only across groups.  No link between two groups is lost, and
    no pairs are made within a group.
    """
    crowded = written_once(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    met = F.sum("size").over(Window.partitionBy("node"))  # an item has a few buckets
    shared = members.join(crowded, "bucket").select("node", "bucket", (-met).alias("rank")).checkpoint()
    sets = sets_of(shared.select("node").distinct()).select("node", "set").checkpoint()
    compared = _stars(shared, "rank").checkpoint()
    links = _similar(compared, sets, similarity, set_of).checkpoint()
    groups = connected_components(links)

    named = _with_groups(shared, groups)
    mixed = named.join(_largest_groups(named), "bucket").checkpoint()
    between = _between_groups(mixed.filter(F.col("held") <= SMALL_BUCKET))
    apart = mixed.filter(F.col("held") > SMALL_BUCKET).select("node").distinct()
    crowd = sets.join(apart, "node", "left_semi").select("node", set_of(F.col("set")).alias("set"))
    rare = _rare_elements(crowd, similarity).checkpoint()
    pairs = _ordered(between.union(_across(_stars(rare), groups))).distinct().join(_ordered(compared), ["a", "b"], "left_anti")
    links = _hung(groups).union(_similar(pairs, sets, similarity, set_of)).checkpoint()
    groups = connected_components(links)

    named = _with_groups(rare, groups)
    split = named.join(_largest_groups(named), "bucket").join(_bit_maps(crowd), "node").checkpoint()
    outside = split.filter("component <> largest").select(
        "bucket", F.col("node").alias("a"), F.col("component").alias("of"), F.col("size").alias("own"),
        F.col("at").alias("own_at"),
        *(F.col(f"bits_{word}").alias(f"own_bits_{word}") for word in range(WORDS)),
    )
    # So many elements must agree; the rarest of them then comes early in both sets.
    agree = F.ceil((F.col("size") + F.col("own")) * (similarity / (1 + similarity)) - 1e-9)
    # Every bit that differs stands for at least one element that only one of the sets has.
    differ = reduce(
        Column.__add__, (F.bit_count(F.col(f"bits_{word}").bitwiseXOR(F.col(f"own_bits_{word}"))) for word in range(WORDS))
    )
    # Both may be outside the largest group; such a pair is taken once.
    rest = (
        outside.join(split, "bucket")
        .filter("component <> of and (component = largest or node < a)")
        .filter(differ <= F.col("size") + F.col("own") - 2 * agree)
        .filter((F.col("at") <= F.col("size") - agree + 1) & (F.col("own_at") <= F.col("own") - agree + 1))
        .select("a", F.col("node").alias("b")).distinct()
    )
    return connected_components(_hung(groups).union(_similar(rest, sets, similarity, set_of)))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _hung(groups: DataFrame) -> DataFrame:
    """Groups as links to their smallest node."""
    return groups.filter("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose two nodes are in different groups."""
    one, other = (
        groups.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("a", "b")
    )
    return (
        pairs.join(one, "a", "left").join(other, "b", "left")
        .filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    )
