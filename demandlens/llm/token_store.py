"""Token ids of a corpus in grammar-compressed blocks that can be read document by document.

Documents lie in ascending id order. Each block of about ``BLOCK_TOKENS`` ids is compressed
by Re-Pair (Larsson and Moffat, 1999): frequent pairs of adjacent symbols are replaced by
new symbols, round after round, never across two documents. A block is one row of a Parquet
table, which Spark writes whole or not at all:

* ``part``, ``block``: position of the block; ``n_tokens``: ids it expands to;
* ``doc_ids``, ``doc_tokens``, ``doc_symbols``: its documents, their ids and their symbols;
* ``rules``: two symbols for each symbol from ``base`` on; ``rule_tokens``: the ids each
  expands to, so that a position inside a document is found without expanding it;
* ``symbols``: the compressed sequence, little-endian unsigned 16- or 32-bit (``width``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.llm.byte_bpe import load_piece_encoder
from demandlens.sources.storage import shared_path

BLOCK_TOKENS = 1 << 20
#: Occurrences from which a pair is worth a rule.
LEAST_USES = 12
RULES_PER_ROUND = 2_400
#: Rules that must fit below 65,535 beside the ids for symbols to take 16 bits.
LEAST_ROOM = 12_000
#: Pairs are first counted by a hash of so many bits, which shows most rare ones.
SLOT_BITS = 18

BLOCK_SCHEMA = (
    "part int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, doc_symbols array<long>, "
    "base long, rules array<long>, rule_tokens array<long>, width int, symbols binary"
)


def _frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` values of ``pairs`` that occur ``LEAST_USES`` times, the rarest first."""
    if not pairs.size:
        return pairs
    ranked = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    uses, values = np.diff(starts, append=ranked.size), ranked[starts]
    often = np.flatnonzero(uses >= LEAST_USES)
    return values[often[np.argsort(uses[often], kind="stable")[max(0, often.size - most) :]]]


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair of ``ids``, whose documents end before each of ``ends``.

    Goes on until no pair occurs ``LEAST_USES`` times or the symbols' width is used up.
    Returns the symbols, the symbols per document, the rules (pairs of symbols) and the
    first symbol that stands for a rule.
    """
    base = int(ids.max(initial=0)) + 1
    narrow = base + LEAST_ROOM < 0xFFFF
    kind, bits = (np.uint32, 16) if narrow else (np.uint64, 32)
    symbols, last = ids.astype(kind), np.zeros(ids.size, bool)
    last[ends[ends > 0] - 1] = True
    hopeful = np.ones(ids.size, bool)  # where a pair begins that may be frequent; a rare one never becomes so
    rules: list[np.ndarray] = []
    known = 0
    while symbols.size > 1:
        at = np.flatnonzero(hopeful[:-1] & ~last[:-1])  # no pair reaches across two documents
        pairs = (symbols[at] << kind(bits)) | symbols[at + 1]
        slots = ((pairs ^ (pairs >> kind(bits - 3))) * kind(2654435761)) >> kind(2 * bits - SLOT_BITS)
        crowded = np.flatnonzero((np.bincount(slots, minlength=1 << SLOT_BITS) >= LEAST_USES)[slots])
        at, pairs, slots = at[crowded], pairs[crowded], slots[crowded] >> kind(SLOT_BITS - 16)
        chosen = _frequent_pairs(pairs, min(RULES_PER_ROUND, (1 << bits) - 1 - base - known))
        if not chosen.size:
            break
        table = np.zeros(1 << 16, np.intp)
        chosen_slots = ((chosen ^ (chosen >> kind(bits - 3))) * kind(2654435761)) >> kind(2 * bits - 16)
        table[chosen_slots] = np.arange(chosen.size)  # of two in one slot the more frequent stays
        rule = table[slots]
        fits = np.flatnonzero(chosen[rule] == pairs)
        hopeful[:] = False
        hopeful[at] = True
        at, rule = at[fits], rule[fits]
        place = np.arange(at.size)
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        second = (place - run_start) % 2 == 0  # of overlapping pairs every second one
        at = at[second]
        symbols[at] = base + known + rule[second]
        last[at] |= last[at + 1]
        hopeful[at] = hopeful[at - 1] = True
        kept = np.ones(symbols.size, bool)
        kept[at + 1] = False
        left = np.flatnonzero(kept)
        symbols, last, hopeful = symbols[left], last[left], hopeful[left]
        rules.append(np.stack([chosen >> kind(bits), chosen & kind((1 << bits) - 1)], axis=1))
        known += chosen.size
    found = np.concatenate(rules) if rules else np.empty((0, 2), kind)
    filled = np.diff(ends, prepend=0) > 0
    per_document = np.zeros(ends.size, np.int64)
    per_document[filled] = np.diff(np.flatnonzero(last), prepend=-1)
    return symbols.astype("<u2" if narrow else "<u4"), per_document, found.astype(np.int64), base


@lru_cache(2)
def _single_ids(count: int) -> list[bytes]:
    return [k.to_bytes(4, "little") for k in range(count)]


def expansions(rules: np.ndarray, base: int) -> list[bytes]:
    """What each symbol stands for: little-endian unsigned 32-bit ids."""
    found = [*_single_ids(base)]
    for left, right in rules.tolist():
        found.append(found[left] + found[right])
    return found


def _block_row(part: int, block: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    tokens = np.array([len(x) // 4 for x in encoded], np.int64)
    symbols, per_document, rules, base = compress(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(tokens))
    lengths = [1] * base
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    values = [
        part, block, int(tokens.sum()), doc_ids, tokens, per_document,
        base, rules.ravel(), lengths[base:], symbols.dtype.itemsize, symbols.tobytes(),
    ]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), longs, longs, longs, pa.int64(), longs, longs, pa.int32(), pa.binary()]
    names = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def write_tokens(documents: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode every whole text, append ``end_id`` to each and write the blocks to ``path``.

    ``vocabulary`` is a byte-level BPE file that every executor can open. A null text is
    empty, rows with a null id come first, and repeated rows are stored as often as they
    occur. An empty table gives a table without blocks.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_piece_encoder(vocabulary), TaskContext.get().partitionId()
        doc_ids, encoded, size, block = [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                rows = batch.slice(start, 4096)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode_column(rows["text"])):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield _block_row(part, block, doc_ids, encoded)
                        doc_ids, encoded, size, block = [], [], 0, block + 1
        if doc_ids:
            yield _block_row(part, block, doc_ids, encoded)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token table: ``part``, ``block``, ``doc_id``, ``at`` and ``ids``.

    ``at`` counts the ids before the document in its block; ``ids`` are little-endian
    unsigned 32-bit integers. With ``doc_ids`` only these documents are expanded.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stands = pa.array(expansions(np.array(row["rules"], np.int64).reshape(-1, 2), row["base"]), pa.large_binary())
                symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
                ends, starts = np.cumsum(row["doc_symbols"]), np.cumsum([0, *row["doc_tokens"]])
                own = [k for k, x in enumerate(row["doc_ids"]) if wanted is None or x in wanted]
                for first in range(0, len(own), 1024):
                    some = own[first : first + 1024]
                    parts = [symbols[ends[k] - row["doc_symbols"][k] : ends[k]] for k in some]
                    ids = stands.take(pa.array(np.concatenate(parts)))
                    bounds = np.frombuffer(ids.buffers()[1], np.int64)[np.cumsum([0, *map(len, parts)])]
                    texts = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(bounds), ids.buffers()[2]])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["part"]] * len(some), pa.int32()),
                            pa.array([row["block"]] * len(some), pa.int32()),
                            pa.array([row["doc_ids"][k] for k in some], pa.int64()),
                            pa.array(starts[some], pa.int64()),
                            texts.cast(pa.binary()),
                        ],
                        ["part", "block", "doc_id", "at", "ids"],
                    )

    table = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    if wanted is not None:
        table = table.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in sorted(wanted)])))
    return table.mapInArrow(expand, "part int, block int, doc_id long, at long, ids binary")


def expand_span(symbols: np.ndarray, rules: np.ndarray, rule_tokens: np.ndarray, base: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of one document's symbols.

    The lengths of the rules show which symbols overlap the span; only these are opened,
    and of a rule only the side that reaches into the span.
    """
    length = lambda x: 1 if x < base else int(rule_tokens[x - base])
    sizes = np.ones(symbols.size, np.int64)
    sizes[symbols >= base] = rule_tokens[symbols[symbols >= base].astype(np.int64) - base]
    ends, stop = np.cumsum(sizes), start + count
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends - sizes, stop, side="left")
    at, found = int(ends[first] - sizes[first]) if first < last else stop, []
    waiting = symbols[first:last].tolist()[::-1]
    while waiting and at < stop:
        symbol = waiting.pop()
        if at + length(symbol) <= start:
            at += length(symbol)
        elif symbol < base:
            found.append(symbol)
            at += 1
        else:
            waiting.extend(rules[symbol - base][::-1].tolist())
    return np.array(found, "<u4")


def read_spans(spark: SparkSession, path: str, spans: dict[int, tuple[int, int]]) -> DataFrame:
    """Parts of documents: ``doc_id`` and ``ids`` (array) for each id's (start, count).

    A span that reaches past the end is cut there; an id stored twice gives two rows.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths = np.array(row["rules"], np.int64).reshape(-1, 2), np.array(row["rule_tokens"], np.int64)
                symbols, ends = np.frombuffer(row["symbols"], f"<u{row['width']}"), np.cumsum(row["doc_symbols"])
                own = [k for k, x in enumerate(row["doc_ids"]) if x in spans]
                parts = [
                    expand_span(symbols[ends[k] - row["doc_symbols"][k] : ends[k]], rules, lengths, row["base"], *spans[row["doc_ids"][k]])
                    for k in own
                ]
                columns = [pa.array([row["doc_ids"][k] for k in own], pa.int64()), pa.array(parts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    wanted = F.array(*[F.lit(x).cast("long") for x in sorted(spans)]).cast("array<long>")
    table = spark.read.schema(BLOCK_SCHEMA).parquet(path).where(F.arrays_overlap("doc_ids", wanted))
    return table.mapInArrow(expand, "doc_id long, ids array<long>")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids before each block of a token table: ``part``, ``block``, ``start``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path).select("part", "block", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_starts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    within = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("in_part"))
    return within.join(part_starts, "part").select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start"))


def token_digests(documents: DataFrame, vocabulary: str, end_id: int, path: str | None = None) -> DataFrame:
    """Write a corpus as tokens and describe each document from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``. Without ``path`` the table lies in a new folder of the shared storage.
    """
    spark = documents.sparkSession
    path = path or shared_path(spark, "tokens", uuid.uuid4().hex)
    write_tokens(documents, vocabulary, end_id, path)
    read = read_tokens(spark, path).select(
        "part", "block", "doc_id", "at", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return read.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
