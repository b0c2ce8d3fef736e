"""Dealing documents to the shards of a storage cluster, so that few of them move when it changes.

The cluster is a tree: regions hold racks, and racks hold shards. A document goes down from the
root. At each level every child draws a number, hashed from its name and the document's id, that
favours heavier children, and the best draw wins. A child's draw depends on nothing but its own
name and weight. So when weights change, documents only move into subtrees that became heavier
and out of those that became lighter; within all others each stays where it is. A new shard
that comes as a region of its own takes documents only into itself.
"""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.llm.tables import table, written
from devpulse.session import work_dir

SHARDS = 40
#: Shape of an even cluster.
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
#: A shard's documents are numbered in groups of about this size.
NUMBERED_TOGETHER = 100_000

#: Weight of each shard by region and rack.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, per_rack: int = SHARDS_PER_RACK, racks: int = RACKS_PER_REGION) -> Tree:
    """A tree of equal shards, numbered from 0."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, as a region of its own."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _children(tree: Tree) -> dict[str, list[dict]]:
    """The children of each inner node, by its path, with their own paths and weights."""
    found: dict[str, list[dict]] = {}

    def weigh(node: dict | float, path: str) -> float:
        if not isinstance(node, dict):
            return float(node)
        below = [{"path": f"{path}/{name}", "weight": weigh(child, f"{path}/{name}")} for name, child in node.items()]
        found[path] = [child for child in below if child["weight"] > 0]
        return sum(child["weight"] for child in found[path])

    if weigh(tree, "") <= 0:
        raise ValueError("the tree holds no shard with a positive weight")
    return found


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``tree`` gives a row with this ``key``; rows with equal keys share it."""
    children = F.from_json(F.lit(json.dumps(_children(tree))), "map<string,array<struct<path:string,weight:double>>>")

    def draw(child: Column) -> Column:
        number = (F.pmod(F.xxhash64(child["path"], key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((F.log(number) / child["weight"]).alias("draw"), child["path"].alias("path"))

    path = F.lit("")
    for _ in range(3):
        path = F.array_max(F.transform(F.element_at(children, path), draw))["path"]
    return F.substring_index(path, "/", -1).cast("int")


def write_shards(docs: DataFrame, tree: Tree, folder: str) -> None:
    """Write each row of ``docs`` whole, as ``doc``, with its ``slot`` to the folder of its ``shard``.

    Slots number a shard's rows from 0 without gaps. Rows with one ``doc_id`` share a shard, and
    those without one do too. A shard is written by as many tasks as its size asks for.
    """
    key = F.col("doc_id")
    groups = max(1, ceil(docs.count() / len(_leaves(tree)) / NUMBERED_TOGETHER))
    placed = {"shard": shard_of(key, tree), "part": F.pmod(F.xxhash64(F.lit("part"), key), F.lit(groups))}
    sizes = docs.select("doc_id").select(*(column.alias(name) for name, column in placed.items())).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")), "shard-starts")

    rows = docs.select(F.struct("*").alias("doc"), *(column.alias(name) for name, column in placed.items()))
    order = Window.partitionBy("shard", "part").orderBy("doc.doc_id", F.xxhash64("doc"))
    rows = rows.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
    rows.select("shard", (F.col("start") + F.col("place")).alias("slot"), "doc").write.partitionBy("shard").parquet(folder)


def _leaves(tree: Tree) -> list[int]:
    return [shard for racks in tree.values() for rack in racks.values() for shard in rack]


def read_shards(spark: SparkSession, folder: str, doc: T.StructType) -> DataFrame:
    """``shard``, ``slot`` and ``doc`` of all rows in the files; ``doc`` is the schema of the written documents."""
    schema = T.StructType().add("slot", "long").add("doc", doc).add("shard", "integer")
    return spark.read.schema(schema).parquet(folder).select("shard", "slot", "doc")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to forty shards, and report from the files where each lies and where it would lie with one more."""
    docs, tree, folder = table(spark, tables_dir, "documents"), even_tree(SHARDS), work_dir(spark, "shards")
    write_shards(docs, tree, folder)
    text = F.coalesce("doc.text", F.lit(""))
    return read_shards(spark, folder, docs.schema).select(
        "doc.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc.doc_id"), with_shard(tree, SHARDS)).alias("grown_shard"),
    )
