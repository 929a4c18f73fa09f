"""The trie of conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share those turns' nodes, so the trie shows
what a training run saves by computing shared beginnings once. A node is known by a hash of
its turns that can be put together from parts, so no conversation has to pass through one
task. Subtree totals come from parallel tree contraction: join rounds alternately rake the
leaves into their parents and splice single children's parents out of chains. Long chains
halve with every round, so the rounds grow with the logarithm of the depth. Replaying the
splices backwards then gives the spliced nodes their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.operators.numbering import rank_within

#: Turns of one conversation, and neighbouring conversation ids, handled as one block.
BLOCK = 4096
PREFIX = ["depth", "hash_a", "hash_b"]
NODE = ["conv_id", "depth"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the number and the 128-bit hash of the turns up to it and before it.

    The hash is the exclusive or of one hash per turn and place. Blocks of turns are hashed
    apart and then combined, so a conversation of any length is spread over many tasks.
    """
    texts = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    own = [F.xxhash64(F.lit(salt), "depth", "role", "text").alias(name) for salt, name in enumerate(("own_a", "own_b"))]
    hashed = stored(rank_within(texts, ["conv_id"], order, "depth").select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"), *own,
        F.expr(f"(depth - 1) div {BLOCK}").alias("block"),
    ), "turn-hashes")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{x}").alias(f"block_{x}") for x in "ab"])
    before = blocks.select("conv_id", "block", *[
        F.coalesce(F.bit_xor(f"block_{x}").over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"])
    running = hashed.withColumns({f"running_{x}": F.bit_xor(f"own_{x}").over(inside) for x in "ab"})
    joined = running.join(before, ["conv_id", "block"]).withColumns(
        {f"hash_{x}": F.col(f"before_{x}").bitwiseXOR(F.col(f"running_{x}")) for x in "ab"})
    return joined.select("conv_id", "chars", *PREFIX, *[
        F.col(f"hash_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"parent_{x}") for x in "ab"])


def _ids_digest(ends: DataFrame) -> DataFrame:
    """Per prefix: the SHA-256 of its conversations' ids, ascending and parted by commas.

    Ids are first put together in blocks of neighbouring numbers; the blocks of a prefix then
    stream through one running digest, which never holds more than one of them.
    """
    blocks = ends.groupBy(*PREFIX, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in done], kind) for n, kind in enumerate(kinds)], [*PREFIX, "ends_sha256"])

        current, running = None, None
        for batch in batches:
            done = []
            for *prefix, ids in zip(*(batch[name].to_pylist() for name in [*PREFIX, "ids"])):
                if prefix == current:
                    running.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, running.hexdigest()))
                current, running = prefix, hashlib.sha256(ids.encode())
            yield batch_of(done)
        if current:
            yield batch_of([(*current, running.hexdigest())])

    in_order = blocks.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "block")
    return in_order.select(*PREFIX, "ids").mapInArrow(digest, "depth int, hash_a long, hash_b long, ends_sha256 string")


def _priority(depth: Column) -> Column:
    """Decides which of two neighbours in a chain goes first: odd depths, then odd multiples of 2, of 4 and so on."""
    lowest_bit = depth.cast("long").bitwiseAND(-depth.cast("long"))
    return F.when(depth == 0, F.lit(2**62)).otherwise(lowest_bit * 2**31 + depth)


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """Sums each of the columns ``sums`` over the whole subtree of every node, by tree contraction.

    ``tree`` has a row per node with ``conv_id`` and ``depth`` as its key, ``parent_conv_id``
    and ``parent_depth`` (null for the root, whose depth is 0) and ``children``, the number of
    its rows in ``tree`` that name it as parent. Each round

    * rakes: all leaves leave the tree, their finished totals go to their parents;
    * splices: nodes with one child left leave it too, unless a neighbour goes first. The child
      takes the grandparent as parent and carries (``over_``) what the spliced node held.

    Every step is stored, so no plan grows and a lost executor costs one step.
    """
    over = [f"over_{name}" for name in sums]
    live = stored(tree.select(*NODE, "parent_conv_id", "parent_depth", "children", *sums,
                              *[F.lit(0).cast("long").alias(name) for name in over]), "trie-live")
    raked, splices = [], []
    while True:
        raked.append(live.where("children = 0").select(*NODE, *sums))
        inner = live.where("children > 0")
        if inner.isEmpty():
            break
        leaf = F.col("children") == 0
        below = live.where("parent_depth is not null").groupBy("parent_conv_id", "parent_depth").agg(
            F.count_if(~leaf).alias("staying"), F.max(F.when(~leaf, F.col("depth"))).alias("child_depth"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(name) + F.col(carried))), F.lit(0)).alias(f"raked_{name}")
              for name, carried in zip(sums, over)],
        ).withColumnsRenamed({"parent_conv_id": "conv_id", "parent_depth": "depth"})
        turn = _priority(F.col("depth"))
        spliced = ((F.col("children") == 1) & (F.col("depth") > 0)
                   & (turn < _priority(F.col("parent_depth"))) & (turn < _priority(F.col("child_depth"))))
        after_rake = inner.join(below, NODE).withColumns(
            {"children": F.col("staying")} | {name: F.col(name) + F.col(f"raked_{name}") for name in sums})
        after_rake = stored(after_rake.withColumn("spliced", spliced).drop("staying", *[f"raked_{n}" for n in sums]), "trie-raked")
        gone = after_rake.where("spliced").select(
            F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"),
            F.col("parent_conv_id").alias("up_conv_id"), F.col("parent_depth").alias("up_depth"),
            *[F.col(name).alias(f"gone_{name}") for name in [*sums, *over]],
        )
        joined = stored(after_rake.where("not spliced").join(gone, ["parent_conv_id", "parent_depth"], "left"), "trie-spliced")
        was_spliced = F.col("up_depth").isNotNull()
        splices.append(joined.where(was_spliced).select(
            F.col("parent_conv_id").alias("gone_conv_id"), F.col("parent_depth").alias("gone_depth"), *NODE,
            *[(F.col(f"gone_{name}") + F.col(carried)).alias(f"gone_{name}") for name, carried in zip(sums, over)],
        ))
        live = joined.select(
            *NODE, "children", *sums,
            F.when(was_spliced, F.col("up_conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
            F.when(was_spliced, F.col("up_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"),
            *[(F.col(carried) + F.when(was_spliced, F.col(f"gone_{name}") + F.col(f"gone_{carried}")).otherwise(0)).alias(carried)
              for name, carried in zip(sums, over)],
        )
    known = raked
    for splice in reversed(splices):
        if not splice.isEmpty():
            found = splice.join(reduce(DataFrame.unionByName, known), NODE).select(
                F.col("gone_conv_id").alias("conv_id"), F.col("gone_depth").alias("depth"),
                *[(F.col(f"gone_{name}") + F.col(name)).alias(name) for name in sums])
            known = [*known, stored(found, "trie-expanded")]
    return reduce(DataFrame.unionByName, known)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``,
    nulls first, ties by role and text; a repeated row is a turn of its own; a null role or
    text counts as empty. Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further conversations (``conv_id``) that have no turns. Without
    any conversation there are no rows; other columns are left out.

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, the number of
    turns; ``parent_conv_id``; ``n_convs``; ``n_children``; over the subtree with its top
    ``n_leaves`` and ``saved_tokens``, the characters of turns that need not be computed
    again; ``ends_sha256``, a digest of the ids of the conversations that end here.
    """
    rows = stored(turn_prefixes(turns), "turn-prefixes")
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        none = [F.lit(0).cast(kind).alias(name) for name, kind in zip(PREFIX, ("int", "long", "long"))]
        last = last.unionByName(ids.join(last, "conv_id", "left_anti").select("conv_id", *none))
    last = stored(last, "conversation-ends")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast(kind).alias(name) for name, kind in zip(PREFIX, ("int", "long", "long"))], "conv_id", "n_convs",
        *[F.lit(None).cast("long").alias(name) for name in ("parent_a", "parent_b")], F.lit(0).cast("long").alias("chars"))
    nodes = rows.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(name).alias(name) for name in ("parent_a", "parent_b", "chars")]).unionByName(root)
    nodes = stored(nodes.join(_ids_digest(last), PREFIX, "left"), "trie-nodes")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("parent_depth"),
                           F.col("hash_a").alias("parent_a"), F.col("hash_b").alias("parent_b"))
    placed = nodes.withColumn("parent_depth", F.when(F.col("depth") > 0, F.col("depth") - 1)).join(
        parents, ["parent_depth", "parent_a", "parent_b"], "left")
    placed = stored(placed.select(*NODE, "parent_conv_id", "parent_depth", "n_convs", "chars", "ends_sha256"), "trie-placed")
    # What one conversation alone goes through is a chain to one leaf that saves nothing, so only
    # shared nodes are contracted; their unshared children count as leaves raked beforehand.
    shared = F.col("n_convs") > 1
    children = placed.where("parent_depth is not null").groupBy(
        F.col("parent_conv_id").alias("conv_id"), F.col("parent_depth").alias("depth")
    ).agg(F.count("*").alias("n_children"), F.count_if(shared).alias("children"))
    counted = stored(placed.join(children, NODE, "left").fillna(0, ["n_children", "children"]), "trie-counted")
    tree = counted.where(shared).withColumns({
        "n_leaves": F.when(F.col("n_children") == 0, F.lit(1)).otherwise(F.col("n_children") - F.col("children")).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
    })
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    return counted.join(totals, NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
