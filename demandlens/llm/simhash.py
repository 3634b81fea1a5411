"""Near-duplicate documents by SimHash fingerprints with pigeonring filtering.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word shingles. Two
fingerprints are linked when they differ in at most ``max_distance`` bits. Candidates come
from the pigeonring principle: cut both into ``max_distance + 1`` segments on a ring; for
any linked pair some segment starts a chain in which the first segment agrees, the first
two differ in at most one bit, the first three in at most two, and so on. Fingerprints
meet in buckets on the first segment and one half of the second (one of the halves must
agree), and the rest of the chain prunes a bucket's pairs before the full comparison.

Copies cost one row per distinct fingerprint, and a bucket yields a star per group instead
of all its pairs. A bucket above ``BLOCK`` fingerprints is cut into blocks whose pairs are
compared in separate tasks, so no task holds an unbounded group and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.components import connected_components
from demandlens.llm.numbering import row_key
from demandlens.sources.storage import ensure_checkpoint_dir

BITS = 64
#: Fingerprints of one bucket that are compared in one task.
BLOCK = 20_000
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 14
HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one UTF-8 text as an unsigned integer; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z and the ASCII white space count
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, last, CHUNK):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(start + CHUNK, last))
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last, bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer with the same bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each ring segment."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _field(value: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))


def _bucket_keys(value: Column, max_distance: int) -> Column:
    """Array of (ring start, half, bits that must agree) of one fingerprint."""
    ring = _segments(max_distance)
    keys = []
    for start, (low, width) in enumerate(ring):
        first = _field(value, low, width)
        if len(ring) == 1:
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(0).alias("half"), first.alias("bits")))
            continue
        next_low, next_width = ring[(start + 1) % len(ring)]
        cut = next_width // 2
        for half, (at, size) in enumerate([(next_low, cut), (next_low + cut, next_width - cut)]):
            bits = F.shiftleft(first, size).bitwiseOR(_field(value, at, size))
            keys.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), bits.alias("bits")))
    return F.array(*keys)


def _chain_masks(start: int, max_distance: int) -> list[np.uint64]:
    """Bits of the first two, three, ... segments of the chain from ``start``."""
    ring, mask, masks = _segments(max_distance), 0, []
    for step in range(len(ring)):
        low, width = ring[(start + step) % len(ring)]
        mask |= ((1 << width) - 1) << low
        masks.append(np.uint64(mask))
    return masks[1:] or masks


def bucket_stars(values: np.ndarray, start: int, max_distance: int) -> list[tuple[int, int]]:
    """Links from each group of chained fingerprints in a bucket to the group's smallest."""
    masks = _chain_masks(start, max_distance)
    budgets = range(1, max_distance + 1) if max_distance else [0]
    rest, stars = np.sort(values), []
    while rest.size > 1:
        seed, rest = rest[0], rest[1:]
        frontier = [seed]
        while frontier and rest.size:
            differs = rest ^ frontier.pop()
            near = np.arange(rest.size)
            for mask, budget in zip(masks, budgets):
                near = near[np.bitwise_count(differs[near] & mask) <= budget]
            if near.size:
                frontier.extend(rest[near])
                stars.extend((int(seed), int(x)) for x in rest[near].view(np.int64))
                rest = np.delete(rest, near)
    return [(int(np.uint64(a).view(np.int64)), b) for a, b in stars]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct long column ``fingerprint``. The links span each
    bucket's groups; they are not all the pairs.
    """
    keyed = fingerprints.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), max_distance)).alias("key"))
    crowded = (
        keyed.groupBy("key")
        .count()
        .where(F.col("count") > BLOCK)
        .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    placed = keyed.join(crowded, "key", "left").select(
        "key",
        "fingerprint",
        F.explode(
            F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(own, x), F.greatest(own, x)))
        ).alias("block_pair"),
    )

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def stars(starts: pa.Array, members: pa.Array) -> pa.Array:
        found = [
            bucket_stars(m.values.to_numpy(zero_copy_only=False).view(np.uint64), s.as_py(), max_distance)
            for s, m in zip(starts, members)
        ]
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in found], kind)

    met = placed.groupBy("key", "block_pair").agg(F.collect_list("fingerprint").alias("members"))
    return met.where(F.size("members") > 1).select(F.inline(stars("key.start", "members")))


def _grouped(marked: DataFrame, max_distance: int) -> DataFrame:
    """``component`` of each fingerprint in ``marked``, named by its smallest fingerprint."""
    distinct = marked.select("fingerprint").distinct()
    linked = connected_components(fingerprint_links(distinct, max_distance))
    return distinct.join(linked.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id reachable over links. A null or wordless text has fingerprint zero and is linked
    like any other; a text shorter than a shingle is one shingle. Repeated rows stay, a
    null id never names a group that has another id, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select(
        F.col(id_column).alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")
    ).checkpoint()
    first_ids = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = first_ids.join(_grouped(marked, max_distance), "fingerprint").checkpoint()
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``documents`` for each near-duplicate group, that with the smallest ``doc_id``.

    Rows are told apart by their whole content, so ids may repeat or be null: unrelated
    texts under one id both stay, and of copies without an id one stays. Rows with an id
    go before those without, and a hash of the row decides between equal ids.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = row_key(documents)
    marked = documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), *key).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "row_check")).alias("first")
    by_component = marked.join(_grouped(marked, max_distance), "fingerprint").groupBy("component").agg(first)
    kept = by_component.select("first.row_hash", "first.row_check")
    rows = documents.select(F.struct(*[F.col(c) for c in documents.columns]).alias("row"), *key)
    unique = rows.join(kept, ["row_hash", "row_check"], "left_semi").dropDuplicates(["row_hash", "row_check"])
    return unique.select("row.*")
