"""A Merkle tree over a table's rows, and every row's proof of membership, found by pointer jumping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.keys import attach, with_run
from dockflow.session import materialize

FAN_OUT = 8


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, each as its byte length, a colon and its text; NULL is a hyphen."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, values))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with a ``proof`` of ``with_proofs``."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with tree (a number per group, in the groups' order), place (from 0, in the group) and size (of the group).

    Rows are sorted over the whole cluster, so a group with most of them is
    spread out. The groups' shares of each partition say how many rows of a
    group lie in earlier partitions.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(n, group, *order).sortWithinPartitions(group, *order)
    lines = materialize(
        in_order.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    )
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    shares = lines.groupBy(F.col(group).alias("of"), F.col("part").alias("in")).agg(
        F.min("line").alias("first"), F.count("*").alias("n")
    )
    shares = shares.select(
        "of",
        "in",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    placed = lines.join(shares, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.select(*rows.columns, "tree", (F.col("line") + F.col("shift")).alias("place"), "size")


def _node(level: int | Column, place: Column) -> Column:
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct("tree", level.alias("level"), place.cast("long").alias("place"))


def _grow(nodes: DataFrame, level: int, fan_out: int) -> tuple[list[DataFrame], DataFrame, int]:
    """The levels above ``nodes`` (node, tree, place, size, digest), the top node of each tree, and the last level's number.

    Each run of ``fan_out`` neighbours gets a parent, which lists them as children.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], nodes.where("size = 1")
    while not levels or largest > 1:
        level, largest = level + 1, -(-largest // fan_out)
        run = F.floor(F.col("place") / fan_out).alias("run")
        children = F.array_sort(F.collect_list(F.struct("place", "node", "digest"))).alias("children")
        runs = nodes.where("size > 1").groupBy("tree", "size", run).agg(children)
        nodes = materialize(
            runs.select(
                _node(level, F.col("run")).alias("node"),
                "tree",
                F.col("run").alias("place"),
                F.ceil(F.col("size") / fan_out).alias("size"),
                digest(F.array_join("children.digest", "")).alias("digest"),
                "children",
            )
        )
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("size = 1").drop("children"))
    return levels, tops, level


def _step(children: Column, i: Column, fan_out: int) -> Column:
    """The siblings of child ``i`` (from 0): the digests before it and those after it."""
    digests = children["digest"]
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
        F.array_join(F.slice(digests, i + 2, F.lit(fan_out)), "").alias("after"),
    )


def _links(parents: DataFrame, fan_out: int, group_level: int) -> DataFrame:
    """Each child of ``parents`` with a pointer to its parent and the siblings on the way there.

    A child at or below ``group_level`` is the top of its group's tree.
    """
    children = parents.select(F.col("node").alias("up"), "children", F.posexplode("children").alias("i", "child"))
    return children.select(
        "child.node",
        "up",
        F.array(_step(F.col("children"), F.col("i"), fan_out)).alias("path"),
        F.when(F.col("child.node.level") <= group_level, F.col("child.digest")).alias("subroot"),
        F.lit(None).cast("string").alias("root"),
    )


def _jump(nodes: DataFrame) -> DataFrame:
    """``nodes`` once every pointer has reached the root, with the siblings of the whole way.

    In each round a node takes over the pointer of the node that it points to
    and appends that node's siblings, so the distance covered doubles.
    """
    while True:
        nodes = materialize(with_run(nodes))
        if nodes.where("up is not null").isEmpty():
            return nodes.select("node", "path", "subroot", "root")
        ahead = nodes.select(F.col("node").alias("up"), F.struct("up", "path", "subroot", "root").alias("ahead"))
        nodes = attach(nodes, ahead, ["up"]).select(
            "node",
            F.col("ahead.up").alias("up"),
            F.when(F.col("ahead").isNull(), F.col("path")).otherwise(F.concat("path", "ahead.path")).alias("path"),
            F.coalesce("subroot", "ahead.subroot").alias("subroot"),
            F.coalesce("root", "ahead.root").alias("root"),
        )


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str, fan_out: int = FAN_OUT) -> DataFrame:
    """``rows`` with subroot, root and proof of their digests in column ``leaf``.

    The rows of each ``group`` are the leaves of a tree, sorted by ``order``:
    every ``fan_out`` neighbours are hashed together until one node is left, the
    group's subroot. The subroots, sorted by group, are the leaves of the tree
    that gives the root. ``proof`` has a pair (before, after) of sibling digests
    per level from the leaf to the root; ``fold`` turns it back into the root.

    Nodes above the leaves hold their siblings and a pointer to their parent,
    and join themselves until all point to the root; a leaf then continues its
    own siblings with its parent's path. Defined results for odd input: a NULL
    group is a group and comes first; rows of equal or NULL ``order`` are sorted
    by their digests; repeated rows are leaves of their own; columns named
    subroot, root or proof are replaced and others passed on; an empty table
    gives an empty result.
    """
    named = {"subroot", "root", "proof"}
    kept = F.struct(*(c for c in rows.columns if c not in named))
    leaves = materialize(
        rows.select(kept.alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    )
    leaves = materialize(_numbered(leaves, "group", ["order", "digest"]).drop("group", "order"))
    leaves = leaves.withColumn("node", _node(0, F.col("place")))
    levels, tops, height = _grow(leaves.drop("row"), 0, fan_out)
    groups = _numbered(tops.select(F.lit(0).alias("all"), F.col("tree").alias("order"), "node", "digest"), "all", ["order"])
    upper, top, _ = _grow(materialize(groups.select("node", "tree", "place", "size", "digest")), height, fan_out)

    nodes = top.select(
        "node",
        F.lit(None).cast(top.schema["node"].dataType).alias("up"),
        F.array().cast("array<struct<before:string,after:string>>").alias("path"),
        F.when(F.col("node.level") <= height, F.col("digest")).alias("subroot"),
        F.col("digest").alias("root"),
    )
    for parents in levels[1:]:
        nodes = nodes.union(_links(parents, fan_out, -1))
    for parents in upper:
        nodes = nodes.union(_links(parents, fan_out, height))
    homes = _jump(nodes).join(levels[0].select("node", "children"), "node", "left")

    home = F.when(F.col("size") > 1, _node(1, F.floor(F.col("place") / fan_out))).otherwise(F.col("node"))
    found = leaves.select("row", "place", home.alias("node")).join(homes, "node")
    own = _step(F.col("children"), (F.col("place") % fan_out).cast("int"), fan_out)
    proof = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat(F.array(own), "path"))
    return found.select("row.*", "subroot", "root", proof.alias("proof"))
