"""Mix sources to target weights within a budget of tokens.

Documents form a tree of groups, such as domains, their languages and their sources.  The budget
goes down the tree by weight.  A group gets no more than its documents can give in ``max_epochs``
passes; what it leaves goes to its siblings first and only then to those of its ancestors.  Each
leaf passes over its documents in epochs, each in a seeded order of its own, until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.expressions import words
from shelfwatch.session import ensure_checkpoint_dir

_BUCKETS = 16  # bits
_PARTS = 64  # of each leaf, so that no task joins all documents of a large one


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Target weight of a group among its siblings; 1 if none is given."""
    weight = F.lit(1.0)
    for value, given in weights.get(level, {}).items():
        weight = F.when(F.col(level) == value, float(given)).otherwise(weight)
    return weight


def _share_out(groups: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Divide each parent's ``budget`` by ``weight``; full groups leave the rest to siblings."""
    siblings = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), *[c for c in groups.columns if c not in ("room", "weight", "budget")])
    before, after = siblings.rowsBetween(Window.unboundedPreceding, -1), siblings.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    groups = groups.withColumn("rate", left / F.sum("weight").over(after))
    full = F.col("room") <= F.col("rate") * F.col("weight")
    # All groups that are not full get the rate that the first of them is offered.
    rate = F.min(F.when(~full, F.struct(F.col("room") / F.col("weight"), "rate"))).over(Window.partitionBy(*parents))["rate"]
    return groups.withColumn("budget", F.when(full, F.col("room")).otherwise(rate * F.col("weight"))).drop("rate")


def leaf_budgets(sizes: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None, max_epochs: int) -> DataFrame:
    """``budget`` of each leaf, given the ``tokens`` of each; all tokens are the default budget.

    Groups with a weight of 0 get nothing.
    """
    leaves = sizes.withColumn("room", F.col("tokens") * float(max_epochs))
    for level in levels:
        leaves = leaves.withColumn("room", F.when(_weight(level, weights) > 0, F.col("room")).otherwise(0.0))
    if budget is None:
        budget = float(sizes.agg(F.sum("tokens")).first()[0] or 0)
    given = leaves.groupBy().agg(F.least(F.lit(float(budget)), F.sum("room")).alias("budget"))
    parents: list[str] = []
    for level in levels:
        groups = leaves.groupBy(*parents, level).agg(F.sum("room").alias("room")).withColumn("weight", F.greatest(_weight(level, weights), F.lit(1e-12)))
        joined = groups.join(given, parents) if parents else groups.withColumn("budget", F.lit(float(given.first().budget or 0)))
        given = _share_out(joined, parents).select(*parents, level, "budget")
        parents.append(level)
    return leaves.join(given, parents).select(*parents, "tokens", "budget")


def _in_parts(leaves: DataFrame) -> DataFrame:
    """Each leaf once for every part of its documents."""
    return leaves.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))


def mix(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget: float | None = None,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """How often each document is taken, to meet target weights within a token budget.

    ``levels`` names the levels of the tree from the top down, each with a SQL expression on ``docs``;
    nulls form a group of their own.  ``weights`` gives weights by level and group.  Tokens are runs
    of anything but ASCII white space; documents without any are never taken.  The last document of
    a leaf is taken whole.  ``docs`` needs ``doc_id`` and ``text``; rows without an id are left out.

    Returns the levels, ``doc_id``, ``tokens`` and ``copies``, one row for each document taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = list(levels)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    leaf = [F.coalesce(F.expr(expression).cast("string"), F.lit("")).alias(name) for name, expression in levels.items()]
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *leaf, F.size(words(text)).cast("bigint").alias("tokens"))
    sized = sized.where("doc_id is not null and tokens > 0").checkpoint()
    budgets = leaf_budgets(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights or {}, budget, max_epochs)
    epochs = F.floor(F.col("budget") / F.col("tokens"))
    plan = budgets.select(*names, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest")).checkpoint()
    sized = sized.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(_PARTS)))
    order = F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id"))
    placed = sized.join(_in_parts(plan), [*names, "part"]).withColumn("order", order).withColumn("bucket", F.shiftrightunsigned("order", 64 - _BUCKETS))
    # Buckets of the order are summed up first, so only documents of one bucket a leaf are sorted.
    sums = placed.groupBy(*names, "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("sum").over(Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sums.withColumn("before", before).where("before < rest and before + sum >= rest").select(*names, F.col("bucket").alias("last"), "before")
    placed = placed.join(_in_parts(last), [*names, "part"], "left")
    inside = F.coalesce(F.col("bucket") == F.col("last"), F.lit(False))
    whole = placed.where(~inside).withColumn("taken", F.coalesce(F.col("bucket") < F.col("last"), F.lit(False)))
    earlier = F.coalesce(F.sum("tokens").over(Window.partitionBy(*names).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = placed.where(inside).withColumn("taken", F.col("before") + earlier < F.col("rest"))
    copies = (F.col("epochs") + F.col("taken").cast("int")).cast("int").alias("copies")
    return whole.unionByName(edge).select(*names, "doc_id", "tokens", copies).where("copies > 0")


def mixed(docs: DataFrame, levels: Mapping[str, str], **options: object) -> DataFrame:
    """``docs`` as ``mix`` takes them: each document as many times as it has copies.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    copies = mix(docs, levels, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id")
    return docs.join(taken, "doc_id").select(docs.columns)
