"""The prefix trie of conversations: which opening turns are shared, and what sharing them saves.

A node is a distinct sequence of opening turns.  Subtree sums come from an Euler
tour: every node has an arc that enters it and one that leaves it, the arcs form
one linked list, and the sums up to each arc are found by list ranking.  A
subtree's sum is then the difference of two of them, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.sources.sinks import Workspace

#: A list of up to this many arcs (about 100 MB in Python) is walked in one task.
WALKED_ARCS = 250_000
#: Children of one node are chained in this many groups, so that no task orders them all.
SIBLING_GROUPS = 256
WORD = r"[^\x20\x09-\x0D]+"


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all weights that come before each element of a whole list."""
    found = [batch for batch in batches if len(batch)]
    if not found:
        return
    table = pa.Table.from_batches(found)
    ids, after = (list(zip(*(part.to_pylist() for part in table[name].combine_chunks().flatten()))) for name in ("id", "next"))
    names = table.column_names[2:]
    rows = dict(zip(ids, zip(after, *(table[name].to_pylist() for name in names))))
    at = (set(ids) - set(after)).pop()
    total = (0,) * len(names)
    before = {}
    while at in rows:
        before[at] = total
        at, *own = rows[at]
        total = tuple(map(int.__add__, total, own))
    sums = zip(*(before[at] for at in ids))
    yield pa.RecordBatch.from_arrays([table["id"].combine_chunks(), *(pa.array(s, pa.int64()) for s in sums)], ["id", *names])


def sums_before(items: DataFrame, weights: list[str], work: Workspace, walked: int = WALKED_ARCS) -> DataFrame:
    """For each element of a linked list, the sum of each weight over all elements before it.

    ``items`` has ``id`` and ``next`` (structs of equal fields; the last element's
    ``next`` is NULL) and the long columns ``weights``.  Every round tosses a coin for
    each element and joins tails to a head right before them, which shortens the
    list by about a quarter.  A short list is walked; then the rounds are undone.
    """
    gone = [f"{w}_gone" for w in weights]
    rows, rounds = work.save(items, "list"), 0
    while rows.count() > walked:
        toss = F.lit(rounds)

        def heads(c: str) -> Column:
            return F.coalesce(F.xxhash64(c, toss) % 2 == 0, F.lit(True))

        tails = rows.where(~heads("id")).select(F.struct("*").alias("v"))
        takers = rows.where(heads("id") & ~heads("next")).select(F.struct("*").alias("u"))
        joined = takers.join(tails, F.col("u.next") == F.col("v.id"), "full").select(
            F.coalesce("u.id", "v.id").alias("id"),
            F.col("v.next").alias("next"),
            *[(F.coalesce(f"u.{w}", F.lit(0)) + F.col(f"v.{w}")).alias(w) for w in weights],
            F.when(F.col("u.id").isNotNull(), F.col("v.id")).alias("gone"),
            *[F.col(f"u.{w}").alias(g) for w, g in zip(weights, gone)],
        )
        rest = rows.where(heads("id") & heads("next"))
        rounds += 1
        work.save(joined.unionByName(rest, allowMissingColumns=True), f"round_{rounds}")
        rows = work.read(f"round_{rounds}").select("id", "next", *weights)
    found = work.save(rows.coalesce(1).mapInArrow(_walk, rows.drop("next").schema), "sums")
    for k in range(rounds, 0, -1):
        taken = work.read(f"round_{k}").where("gone is not null").select("id", "gone", *gone)
        back = taken.join(found, "id").select(F.col("gone").alias("id"), *[(F.col(w) + F.col(g)).alias(w) for w, g in zip(weights, gone)])
        found = work.save(found.union(back), f"sums_{k}")
    return found


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its joined blocks of ids, which follow each other."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, depth, ids in zip(*(c.to_pylist() for c in batch.select(["a", "b", "depth", "ids"]).columns)):
            if (a, b, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], ["a", "b", "depth", "ends"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["a", "b", "depth", "ends"])


def _openings(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """A row for each conversation and number of opening turns: 128-bit keys of them and of one turn less."""
    content = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = turns.select("conv_id", F.lit(1).alias("begun"), "turn", content.alias("content"))
    every = own.select("conv_id") if ids is None else own.select("conv_id").union(ids.select("conv_id"))
    none = every.distinct().select("conv_id", F.lit(0).alias("begun"))
    order = Window.partitionBy("conv_id").orderBy("begun", "turn", "content")
    rows = own.unionByName(none, allowMissingColumns=True).select(
        "conv_id",
        "content",
        (F.row_number().over(order) - 1).cast("long").alias("depth"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    )
    hashes = [F.when(F.col("depth") > 0, F.xxhash64(F.lit(k), "depth", "content")).otherwise(0).alias(f"own_{k}") for k in "ab"]
    words = F.coalesce(F.regexp_count("content.text", F.lit(WORD)), F.lit(0)).cast("long").alias("words")
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "depth", "last", words, *hashes)
    keys = rows.withColumns({k: F.bit_xor(f"own_{k}").over(upto) for k in "ab"})
    return keys.withColumns({f"up_{k}": F.col(k).bitwiseXOR(F.col(f"own_{k}")) for k in "ab"}).drop("own_a", "own_b")


def _arc(node: str | Column, depth: Column, leaves: bool) -> Column:
    return F.struct(F.col(node).alias("node") if isinstance(node, str) else node.alias("node"), depth.alias("depth"), F.lit(leaves).alias("leaves"))


def _tour(nodes: DataFrame, work: Workspace) -> DataFrame:
    """The arcs of the Euler tour as a linked list; a node's weights sit on the arc that leaves it."""
    depth, up = F.col("depth"), F.col("depth") - 1
    place = F.pmod(F.xxhash64("conv_id"), F.lit(SIBLING_GROUPS)).alias("part")
    children = nodes.where("depth > 0").select("parent_conv_id", "depth", "conv_id", place, "leaf", "saved")
    inside = Window.partitionBy("parent_conv_id", "depth", "part").orderBy("conv_id")
    chained = work.save(
        children.withColumns({"after": F.lead("conv_id").over(inside), "first": F.row_number().over(inside) == 1}), "siblings"
    )
    across = Window.partitionBy("parent_conv_id", "depth").orderBy("part")
    firsts = chained.where("first").select(
        "parent_conv_id", "depth", "part", "conv_id", F.lead("conv_id").over(across).alias("onward"), (F.row_number().over(across) == 1).alias("eldest")
    )
    firsts = work.save(firsts, "first_siblings")
    onward = firsts.where("onward is not null").select("parent_conv_id", "depth", "part", "onward")
    chained = chained.join(onward, ["parent_conv_id", "depth", "part"], "left").withColumn("after", F.coalesce("after", "onward"))
    none = F.lit(0).cast("long")
    leaving = chained.select(
        _arc("conv_id", depth, True).alias("id"),
        F.when(F.col("after").isNotNull(), _arc("after", depth, False)).otherwise(_arc("parent_conv_id", up, True)).alias("next"),
        "leaf",
        "saved",
    )
    root = nodes.where("depth = 0").select(
        _arc("conv_id", depth, True).alias("id"), F.lit(None).cast(leaving.schema["next"].dataType).alias("next"), "leaf", "saved"
    )
    down = firsts.where("eldest").select(
        _arc("parent_conv_id", up, False).alias("id"), _arc("conv_id", depth, False).alias("next"), none.alias("leaf"), none.alias("saved")
    )
    turning = nodes.where("leaf = 1").select(
        _arc("conv_id", depth, False).alias("id"), _arc("conv_id", depth, True).alias("next"), none.alias("leaf"), none.alias("saved")
    )
    return leaving.union(root).union(down).union(turning)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, walked: int = WALKED_ARCS) -> DataFrame:
    """One row for each distinct sequence of opening turns (role and text) of the conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``ids`` may name further conversations
    (``conv_id``), which have no turns.  Turns are ordered by ``turn``, NULL first, then by
    role and text; a NULL role or text is empty.  Repeated rows are repeated turns.  Other
    columns are ignored, and an empty table gives no rows.

    A node is named by its smallest conversation ``conv_id`` and its ``depth``; the root has
    depth 0 and a NULL ``parent_conv_id``.  ``n_convs`` conversations start with it, it has
    ``n_children``, and ``n_leaves`` childless nodes below or at it.  ``saved_tokens`` counts
    the words that need no second reading if every node of the subtree is read once.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the
    conversations that end there.
    """
    work = Workspace(turns.sparkSession, "prefix_trie")
    openings = work.save(_openings(turns, ids), "openings")
    keyed = openings.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.max(c).alias(c) for c in ("words", "up_a", "up_b")]
    )
    keyed = work.save(keyed, "keyed")
    above = keyed.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    named = keyed.join(above, ["up_a", "up_b", "depth"], "left")

    # The ids that end at a node are joined in blocks first, so a node where many end costs few rows.
    blocks = openings.where("last").groupBy("a", "b", "depth", F.shiftright("conv_id", 9).alias("block"))
    blocks = blocks.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    ends = blocks.repartition("a", "b", "depth").sortWithinPartitions("a", "b", "depth", "block")
    ends = ends.mapInArrow(_digests, "a long, b long, depth long, ends string")
    named = work.save(named.join(ends, ["a", "b", "depth"], "left"), "named")

    families = named.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = named.join(families.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
    nodes = work.save(nodes, "nodes")
    sums = sums_before(_tour(nodes, work), ["leaf", "saved"], work, walked)
    sign = F.when(F.col("id.leaves"), 1).otherwise(-1)
    below = sums.groupBy(F.col("id.node").alias("conv_id"), F.col("id.depth").alias("depth")).agg(
        F.sum(sign * F.col("leaf")).alias("leaves_below"), F.sum(sign * F.col("saved")).alias("saved_below")
    )
    return nodes.join(below, ["conv_id", "depth"]).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves_below") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_below") + F.col("saved")).alias("saved_tokens"),
        "ends_sha256",
    )
