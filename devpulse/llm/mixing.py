"""Mixing sources to target weights by repeating or leaving out documents at random.

A source that should supply a share of the output needs each of its documents at some
mean rate. Every document gets a count from the Poisson distribution of that mean,
found by inverting it at a number hashed from the document's id: repeatable, and
made without looking at any other document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.tables import table, written

#: A source's share of the output is in proportion to its size to this power: below 1,
#: small sources are repeated and large ones thinned.
SIZE_POWER = 0.7
#: Up to so many sources, their rates are sent to all tasks; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 50_000
#: Larger means are drawn in parts of at most this, whose sum has the same distribution.
LARGEST_MEAN = 100.0


def _uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) hashed from ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_rates(
    docs: DataFrame, power: float = SIZE_POWER, growth: float = 1.0, weights: DataFrame | None = None
) -> DataFrame:
    """``source`` (null: the rows without one), its mean ``rate``, the number of ``draws`` that it is
    made of, and ``reached``: the chances of at most 0, 1, 2 ... copies in a draw, until they can't be told from 1.

    Sizes are in characters of text. The output has ``growth`` times the input's size. Shares are
    in proportion to the sizes to that ``power``, or to ``weights`` (source, weight) if given;
    sources without a positive weight there then have no rate.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    sizes = written(sizes.where("size > 0").withColumn("weight", F.pow("size", F.lit(power))), "source-sizes")
    total = sizes.agg(F.sum("size").alias("total"))
    if weights is not None:
        wanted = weights.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("weight").cast("double")).alias("weight"))
        sizes = sizes.drop("weight").join(wanted.where("weight > 0"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        sizes = written(sizes, "source-weights")
    total = total.join(F.broadcast(sizes.agg(F.sum("weight").alias("weights"))))
    rate = F.col("total") * growth * F.col("weight") / F.col("weights") / F.col("size")
    rates = sizes.join(F.broadcast(total)).select("source", rate.alias("rate"))  # total is one row
    rates = rates.withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)))
    mean = F.col("rate") / F.col("draws")
    chances = F.aggregate(
        F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int")),
        F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("reached")),
        lambda acc, k: F.struct(
            (acc["log"] + F.log(mean / k)).alias("log"),
            F.concat(
                acc["reached"],
                F.array(F.element_at(acc["reached"], -1) + F.exp(acc["log"] + F.log(mean / k))),
            ).alias("reached"),
        ),
    )
    return rates.select("source", "rate", "draws", chances["reached"].alias("reached"))


def mixed(
    docs: DataFrame, seed: int = 0, power: float = SIZE_POWER, growth: float = 1.0, weights: DataFrame | None = None
) -> DataFrame:
    """``docs`` with each row repeated by its count, in a random order overall.

    Documents of sources without any text, among them null and empty texts, have
    nothing to weigh and are left out, as are sources that ``weights``, if given, doesn't hold. Rows with one ``doc_id`` get one count each, the same.
    """
    rates = written(source_rates(docs, power, growth, weights), "source-rates").select("source", "draws", "reached")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("doc"))  # keeps its columns' names apart from those made here
    copies = lambda draw: F.size(F.filter("reached", lambda chance: chance <= draw))
    first = copies(_uniform(seed, F.col("doc.doc_id")))
    more = F.transform(F.sequence(F.lit(2), F.col("draws")), lambda i: copies(_uniform(seed, F.col("doc.doc_id"), i)))
    count = F.when(F.col("draws") == 1, first).otherwise(F.aggregate(more, first, lambda all, drawn: all + drawn))
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).select("doc", count.alias("count"))
    copies = drawn.where("count > 0").select("doc", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
    placed = copies.select("doc", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that small sources count for more than their size."""
    return mixed(table(spark, tables_dir, "documents"))
