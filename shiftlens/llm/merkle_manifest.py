"""Merkle trees over a dataset: one digest for all of it, and a proof for every record.

Every record has a digest.  In each group (a language, say) the digests are
ordered, and every two neighbours become the digest of both, until one is left.
The groups' last digests are combined in the same way.  Whoever holds that root
can tell from a record and its siblings on the way up whether the record is
unchanged, without the rest of the dataset.

A digest's place is written in digits.  Within a block of bounded size the
digits are grouped away one after another, so that every node holds its
children as nested structs; all steps of a block run in the partition it is in.
The roots of blocks are the places of the next, smaller tree.  On the way back,
the nested structs are unfolded into one row per place with its siblings, again
without a shuffle; only whole blocks are joined with the siblings above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage
from shiftlens.operators.indexing import with_row_index

# Siblings that become one node, and levels of nodes in a block.
RUN = 2
LEVELS = 8
BLOCK = RUN ** LEVELS

RECORD = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*values: Column) -> Column:
    """SHA-256 of values, each with its length in bytes before it, and ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _hashes(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda c: c["node"]["hash"]), "")


def _combined(level: int) -> Column:
    """Whether a tree of n places has more than one node on a level of the block."""
    return F.col("n") > RUN ** level


def _nested(places: DataFrame) -> DataFrame:
    """The blocks (tree, block, n, node) of places (tree, place, n, hash, own)."""
    digits = [F.floor(F.col("place") / RUN ** level) % RUN for level in range(LEVELS)]
    rows = places.select("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"), F.struct("hash", "own").alias("node"),
                         *(d.cast("int").alias(f"digit{i}") for i, d in enumerate(digits)))
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        rest = [f"digit{i}" for i in range(level + 1, LEVELS)]
        rows = rows.groupBy("tree", "block", "n", *rest).agg(F.sort_array(F.collect_list(
            F.struct(F.col(f"digit{level}").alias("digit"), "node"))).alias("children"))
        digest = F.when(_combined(level), F.sha2(_hashes(F.col("children")), 256)).otherwise(F.col("children")[0]["node"]["hash"])
        rows = rows.select("tree", "block", "n", *rest, F.struct(digest.alias("hash"), "children").alias("node"))
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """Places (tree, place, own, above, path) of blocks that know the path above them.

    A path lists, from the place upwards, the digests before and after it among its siblings.
    """
    def below(node: Column, level: int, place: Column, path: Column) -> Column:
        if level < 0:
            return F.array(F.struct(place.alias("place"), node["own"].alias("own"), path.alias("path")))
        every = node["children"]

        def child(c: Column) -> Column:
            step = F.struct(_hashes(F.filter(every, lambda o: o["digit"] < c["digit"])).alias("before"),
                            _hashes(F.filter(every, lambda o: o["digit"] > c["digit"])).alias("after"))
            own = F.filter(F.array(step), lambda _: _combined(level))
            return below(c["node"], level - 1, place * RUN + c["digit"], F.concat(own, path))

        return F.flatten(F.transform(every, child))

    found = below(F.col("node"), LEVELS - 1, F.col("block"), F.col("path"))
    return blocks.select("tree", "above", F.explode(found).alias("found")).select("tree", "above", "found.*")


def _forest(places: DataFrame) -> list[DataFrame]:
    """Blocks of places, of their roots, and so on, until every tree is one block."""
    tiers = []
    while True:
        blocks = stage(_nested(places), "tree_blocks")
        tiers.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return tiers
        places = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                               F.col("node.hash").alias("hash"), F.lit(0).alias("own"))


def _paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every place of the lowest blocks with its path, starting from the paths (tree, above, path) above the trees."""
    found = _unfolded(tiers[-1].join(tops, "tree"))
    for blocks in tiers[-2::-1]:
        upper = found.select("tree", F.col("place").alias("block"), "above", "path")
        found = _unfolded(blocks.join(upper, ["tree", "block"]))
    return found


def prove(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Build the trees over ``leaves`` (leaf, the group's and the order's columns, ...).

    Leaves ascend by ``order`` within their group, groups by their value, null
    first.  Returns the columns of ``leaves`` with subroot, root and path: an
    array that lists, from the leaf upwards, the digests ``before`` and
    ``after`` it among its siblings.  Repeated leaves are places of their own;
    an empty table gives an empty result.
    """
    numbered = with_row_index(leaves.select(F.struct(*leaves.columns).alias("own")),
                              [F.col(f"own.{c}").asc_nulls_first() for c in (group, *order, "leaf")], "place")
    numbered = stage(numbered.withColumn("group", F.col(f"own.{group}")), "leaves")
    # The first place of a group names its tree.
    groups = stage(numbered.groupBy("group").agg(F.min("place").alias("tree"), F.count("place").alias("n"))
                   .withColumnRenamed("group", "name"), "leaf_groups")
    tiers = _forest(numbered.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("place"), "n", F.col("own.leaf").alias("hash"), "own"))

    subroots = with_row_index(tiers[-1].select("tree", F.col("node.hash").alias("hash")), ["tree"], "place")
    over = _forest(subroots.select(F.lit(0).alias("tree"), "place", F.lit(groups.count()).alias("n"), "hash",
                                   F.struct("tree", "hash").alias("own")))
    root = over[-1].select("tree", F.struct(F.col("node.hash").alias("root")).alias("above"),
                           F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    tops = stage(_paths(over, root).select(
        F.col("own.tree").alias("tree"), F.struct(F.col("own.hash").alias("subroot"), "above.root").alias("above"), "path"),
        "group_paths")
    return _paths(tiers, tops).select("own.*", "above.subroot", "above.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def check_received(docs: DataFrame) -> DataFrame:
    """Check received records against the manifest of the originals.

    ``docs`` holds the original documents (doc_id, source, lang, n_chars, text)
    and ``received``, a struct of the same fields as they arrived elsewhere.
    Trees are built per lang by ascending doc_id.  Returns doc_id, leaf,
    subroot, root, proof_sha256 (of all siblings on the way up), folded_root
    (from the received record and the original siblings) and verified, whether
    that is the root.  Nulls are values of their own, rows that repeat are
    checked one by one, and further columns are ignored.
    """
    leaves = docs.select("doc_id", "lang", record_digest(*(F.col(c) for c in RECORD)).alias("leaf"),
                         record_digest(*(F.col(f"received.{c}") for c in RECORD)).alias("received"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return (prove(leaves, "lang", ["doc_id"])
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
