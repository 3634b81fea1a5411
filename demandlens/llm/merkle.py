"""Merkle manifest of a dataset: a digest for every row, one for the whole, and a proof for each row.

The rows of a group are the leaves of a tree in which every ``ARITY`` neighbours become the
digest of their digests, until one is left; the roots of all groups form one more such tree.
A row's proof holds the neighbours on its way to the root, so that anyone with the root can
check the row alone.

Trees are worked through by time-forward processing (Chiang et al., 1995). Every node has a
label, the last leaf below it and its level, and labels ascend from children to parents. A
priority queue ordered by label delivers each digest to the parent that waits for it; a second
sweep in reversed order delivers to each node what its proof has in common with its siblings'.
Spark's sorted exchange is the external part of the queue: it brings together the messages for
``BLOCK`` neighbouring nodes, which one task sweeps with a small heap. The tops of the blocks
are the nodes of the next, far smaller exchange, whatever the size of the largest group.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.numbering import number_rows
from demandlens.sources.storage import ensure_checkpoint_dir

ARITY = 3
#: Levels that one task climbs, and the nodes it starts from.
LEVELS = 8
BLOCK = ARITY**LEVELS

Label = tuple[int, int]
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
PROOF = "proof array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value, a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Root that ``leaf`` leads to over the neighbours in ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def _height(members: int) -> int:
    """Levels that a block climbs: up to the root in a small tree."""
    return next((level for level in range(LEVELS) if ARITY**level >= members), LEVELS)


def sweep_up(digests: list[str], height: int) -> tuple[str, list[tuple[Label, list[tuple[Label, str]]]]]:
    """Digest of the top node, and every inner node's label with its children, by label."""

    def parent(label: Label) -> Label:
        width = ARITY ** (label[1] + 1)
        return min(label[0] // width * width + width, len(digests)) - 1, label[1] + 1

    top, queue, merges = digests[0], [], []
    for place, digest in enumerate(digests):
        if height:
            heappush(queue, (parent((place, 0)), (place, 0), digest))
        while queue and queue[0][0][0] == place:
            label, children = queue[0][0], []
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[1:])
            top = sha256("".join(digest for _, digest in children).encode()).hexdigest()
            merges.append((label, children))
            if label[1] < height:
                heappush(queue, (parent(label), label, top))
    return top, merges


def sweep_down(merges: list, leaves: int) -> list[list[tuple[str, str]]]:
    """Proof of each leaf within the block: what stands left and right of it, level by level."""
    if not merges:
        return [[] for _ in range(leaves)]
    (last, level), _ = merges[-1]
    proofs, queue = [[]] * leaves, [(-last, -level, [])]
    for _, children in reversed(merges):
        suffix = heappop(queue)[2]
        digests = [digest for _, digest in children]
        for k, ((last, level), _) in enumerate(children):
            proof = [("".join(digests[:k]), "".join(digests[k + 1 :])), *suffix]
            if level:
                heappush(queue, (-last, -level, proof))
            else:
                proofs[last] = proof
    return proofs


def _climb(nodes: DataFrame) -> DataFrame:
    """The top node of each block of ``nodes`` (tree, place, members, digest)."""

    def tops(key: tuple, block: pa.Table) -> pa.Table:
        tree, number = key
        block = block.sort_by("place")
        members = block["members"][0].as_py()
        top, _ = sweep_up(block["digest"].to_pylist(), _height(members))
        row = {"tree": tree.as_py(), "place": number.as_py(), "members": -(-members // BLOCK), "digest": top}
        return pa.Table.from_pylist([row])

    blocks = nodes.select("tree", "place", "members", "digest").groupBy("tree", _block().alias("block"))
    return blocks.applyInArrow(tops, "tree string, place long, members long, digest string")


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _deliver(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with ``proof`` and ``subroot``, from those of the blocks' top nodes."""

    def prove(key: tuple, block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, merges = sweep_up(block["digest"].to_pylist(), _height(block["members"][0].as_py()))
        above = [(step["left"], step["right"]) for step in top["proof"][0].as_py()]
        left, right, ends = [], [], [0]
        for proof in sweep_down(merges, block.num_rows):
            for before, after in (*proof, *above):
                left.append(before)
                right.append(after)
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(STEP))
        subroot = pa.array([top["subroot"][0].as_py()] * block.num_rows, pa.string())
        block = block.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
        return block.append_column("subroot", subroot)

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    above = tops.select("tree", "place", "proof", "subroot").groupBy("tree", "place")
    return nodes.groupBy("tree", _block()).cogroup(above).applyInArrow(prove, f"{kept}, {PROOF}, subroot string")


def _rounds(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the nodes that each further exchange starts from; the last are the roots."""
    rounds = [leaves]
    most = leaves.agg(F.max("members")).first()[0] or 1
    while most > 1:
        rounds.append(_climb(rounds[-1]).checkpoint())
        most = -(-most // BLOCK)
    return rounds


def _prove(rounds: list[DataFrame], proven: DataFrame) -> DataFrame:
    """Carry the proofs of the roots down to the leaves."""
    for nodes in reversed(rounds[:-1]):
        proven = _deliver(nodes, proven)
    return proven


def dataset_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[Column] = ()) -> DataFrame:
    """Digests and proof of every row.

    ``leaf`` is a row's digest, such as :func:`row_digest`. Leaves ascend by ``order`` (nulls
    first, equal ones by digest) within ``group``, and groups by the bytes of their name, the
    null group first. Returns the columns ``keep``, ``leaf``, ``subroot`` (of the group),
    ``root`` (of the dataset) and ``proof``, an array of the digests that stand ``left`` and
    ``right`` of the row's own node, level by level. Repeated rows are leaves of their own; a
    single row is its own root; an empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.lit(0), *keep)
    nullable = rows.select(kept.alias("kept")).schema["kept"].dataType.simpleString()
    hashed = rows.select(
        tree.alias("tree"), F.col(order).alias("rank"), leaf.alias("digest"), kept.cast(nullable).alias("kept")
    ).checkpoint()
    ranked = number_rows(hashed, "tree", [F.col("rank"), F.col("digest")])
    groups = _rounds(ranked.select("tree", "place", "members", "digest", "kept").checkpoint())
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    whole = _rounds(number_rows(subroots, "tree", [F.col("name")]).checkpoint())
    top = whole[-1].select("digest").first()
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    known = _prove(whole, whole[-1].withColumns({"proof": no_steps, "subroot": F.col("digest")}))
    known = known.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    if len(groups) > 1:
        proven = _prove(groups, known)
    else:
        proven = groups[0].join(known.drop("place"), "tree")
    return proven.select(
        *[F.col("kept")[name].alias(name) for name in ranked.schema["kept"].dataType.names[1:]],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(top["digest"] if top else None).cast("string").alias("root"),
        "proof",
    )


def verify_copy(documents: DataFrame, columns: Sequence[str], received: dict[str, str], group: str, order: str) -> DataFrame:
    """Check a received copy of each row against the manifest of the original rows.

    ``received`` names, for some of ``columns``, the column that holds the value as received.
    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` (where
    the received row leads to over the original's neighbours) and ``verified``.
    """
    copy = row_digest([received.get(c, c) for c in columns])
    proven = dataset_manifest(documents, row_digest(columns), group, order, [F.col(order), copy.alias("copy_leaf")])
    folded = proven.withColumn("folded_root", fold_proof(F.col("copy_leaf"), F.col("proof")))
    return folded.select(
        order, "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
