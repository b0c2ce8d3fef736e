"""How quality filters act together: what each removes in any order, and its fair share of the removals.

Only the set of filters that a document fails matters, so documents are first counted by that
set. From the counts follows how many documents each coalition of filters removes. A filter's
share over all orders (its Shapley value) comes from potentials: a coalition's potential is the mean of
what it removes and of its members' potentials without one of them each, and a filter's share is the
potential of all filters less the potential without it. Potentials are kept as whole numbers,
multiplied by the number of orders of the coalition.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.tables import table, written

FILTERS = "ABCDE"
#: Coalitions and orders multiply with each filter.
MOST_FILTERS = 7


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``fails`` for each of ``docs``: the sum of 1 for short texts (A), 2 for repetitive
    ones (B), 4 for many capitals (C), 8 for symbols (D) and 16 for copies of a smaller doc_id's text (E).

    Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    words, different = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    conditions = [words < 100, 100 * different < 80 * words, 100 * capitals > 10 * F.length("text"), F.col("text").rlike(r"[#$%&*|]")]
    own = sum(condition.cast("int") * (1 << i) for i, condition in enumerate(conditions))
    rows = written(rows.select("doc_id", "lang", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")), "text-failures")
    # Joined by document and not by text, so that many copies of one text don't meet in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "lang", (F.col("own") + copy).alias("fails"))


def _steps(filters: str) -> Column:
    """Every step of every order: the filter's number, and the filters before it as a sum of powers of two."""
    steps = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": name, "step": step, "filter": i, "before": before})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:int,before:int>>")


def audited(judged: DataFrame, filters: str) -> DataFrame:
    """For each ``part``, order of ``filters`` and step: the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing it alone), ``good_lost`` and ``toxic_lost``
    (of those removed), and ``shapley``: what the filter removes, summed over all orders.

    ``judged`` holds ``part``, ``fails`` (the sum of 2**i for each filter i that the document fails), ``good`` and
    ``toxic``. ``filters`` has a letter for each filter, seven at most.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {n}")
    kinds = judged.groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    kinds = kinds.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("kinds"))

    def removed_by(what: str) -> Column:
        """How many documents each coalition removes."""
        count = lambda coalition: F.aggregate(
            F.filter("kinds", lambda kind: kind["fails"].bitwiseAND(coalition) != 0), F.lit(0).cast("long"), lambda all, kind: all + kind[what]
        )
        return F.transform(F.sequence(F.lit(0), F.lit(everyone)), count)

    def with_potential(known: Column, coalition: Column) -> Column:
        """``known``, the potentials of smaller coalitions, and that of this one."""
        without = [F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0) for i in range(n)]
        own = F.factorial(F.bit_count(coalition) - 1) * F.get("removes", coalition)
        return F.concat(known, F.array(own + sum(without)))

    parts = kinds.select(
        "part", removed_by("documents").alias("removes"), removed_by("good").alias("good"), removed_by("toxic").alias("toxic"),
        F.aggregate("kinds", F.lit(0).cast("long"), lambda all, kind: all + kind["documents"]).alias("documents"),
    )
    empty = F.array(F.lit(0).cast("long"))
    parts = parts.withColumn("potentials", F.aggregate(F.sequence(F.lit(1), F.lit(everyone)), empty, with_potential))

    rows = parts.select("*", F.explode(_steps(filters)).alias("at")).select("*", "at.*")
    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    after, others = F.col("before").bitwiseOR(own), F.lit(everyone).bitwiseXOR(own)
    gained = lambda of: F.get(of, after) - F.get(of, F.col("before"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.get("removes", after)).alias("kept"),
        gained("removes").alias("removed"),
        (F.get("removes", own) - gained("removes")).alias("redundant"),
        (F.get("removes", F.lit(everyone)) - F.get("removes", others)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(everyone)) - n * F.get("potentials", others)).alias("shapley"),
    )


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters of ``failures`` over all documents, by language; documents without a label are neither good nor toxic."""
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = failures(table(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    return audited(judged.select(F.coalesce("lang", F.lit("")).alias("part"), "fails", "good", "toxic"), FILTERS)
