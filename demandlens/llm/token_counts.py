"""Token counts of documents that keep being edited.

Each document has a segment tree: its text is cut into leaves of whole words, a leaf holds
the number of its tokens, and every node above the sum of its two children. An edit encodes
only the leaves it touches and one on either side (their words may join with the new text),
then refreshes the sums on the way to the root.

Trees are stored beside their texts, so a document is encoded in full only once: later edits
start from the stored tree, and their result can be stored as the next version.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.llm.byte_bpe import PieceEncoder, load_piece_encoder, pieces_of
from demandlens.sources.storage import keep_table

#: Words of a leaf.
LEAF_WORDS = 32
#: Characters above which an edited region gets leaves of its own instead of larger ones.
LARGE_LEAF = 2_000

TREE = "struct<chars: array<int>, sums: array<long>>"


def _sums(counts: list[int]) -> np.ndarray:
    """Heap of a complete binary tree: node k has children 2k and 2k+1, node 1 is the root."""
    width = 1 << max(0, len(counts) - 1).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width : width + len(counts)] = counts
    while width > 1:
        sums[width // 2 : width] = sums[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return sums


def _leaves(text: str, words: int = LEAF_WORDS) -> list[str]:
    pieces = pieces_of(text)
    return ["".join(pieces[at : at + words]) for at in range(0, len(pieces), words)] or [""]


def _count(encoder: PieceEncoder, leaves: list[str]) -> list[int]:
    return [len(ids) // 4 for ids in encoder.encode(leaves)]


class CountTree:
    """Segment tree of one text: characters per leaf and the heap of token sums."""

    def __init__(self, text: str, chars: np.ndarray, sums: np.ndarray):
        self.text, self.chars, self.sums, self.encoded_chars = text, np.array(chars), np.array(sums), 0

    @classmethod
    def build(cls, text: str, encoder: PieceEncoder) -> CountTree:
        leaves = _leaves(text)
        return cls(text, np.array([*map(len, leaves)]), _sums(_count(encoder, leaves)))

    def replace(self, start: int, removed: int, inserted: str, encoder: PieceEncoder) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; both are clamped."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        ends, filled = np.cumsum(self.chars), np.flatnonzero(self.chars)
        place = lambda at: int(np.searchsorted(ends[filled], at, side="right"))
        first = int(filled[max(0, place(start - 1) - 1)]) if filled.size else 0
        last = int(filled[min(filled.size - 1, place(end) + 1)]) if filled.size else 0
        opened, closed = int(ends[first] - self.chars[first]), int(ends[last])
        region = self.text[opened:start] + inserted + self.text[end:closed]
        self.text = self.text[:opened] + region + self.text[closed:]
        self.encoded_chars += len(region)
        room, width = last - first + 1, len(self.sums) // 2
        if len(region) > LARGE_LEAF * room:
            leaves = _leaves(region)
            kept = self.sums[width : width + len(self.chars)].tolist()
            self.chars = np.concatenate([self.chars[:first], [*map(len, leaves)], self.chars[last + 1 :]])
            self.sums = _sums(kept[:first] + _count(encoder, leaves) + kept[last + 1 :])
            return
        leaves = _leaves(region, max(1, -(-len(pieces_of(region)) // room)))
        leaves += [""] * (room - len(leaves))
        self.chars[first : last + 1] = [*map(len, leaves)]
        self.sums[width + first : width + last + 1] = _count(encoder, leaves)
        low, high = (width + first) // 2, (width + last) // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2


def _as_arrow(trees: list[CountTree]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], pa.list_(pa.int32())), pa.array([t.sums for t in trees], pa.list_(pa.int64()))],
        ["chars", "sums"],
    )


def count_tree(text: Column, vocabulary: str) -> Column:
    """Segment tree of a text column; a null text is empty."""

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        encoder = load_piece_encoder(vocabulary)
        return _as_arrow([CountTree.build(t.as_py() or "", encoder) for t in texts])

    return build(text)


def edit_tree(text: Column, tree: Column, edits: Column, vocabulary: str) -> Column:
    """Apply edits to a text and its tree: struct of ``text``, ``tree`` and ``encoded_chars``.

    ``edits`` is an array of (start, removed, inserted) with places in the text as it was.
    They must not overlap; of edits at one place the first in the array comes first.
    """

    @F.arrow_udf(f"struct<text: string, tree: {TREE}, encoded_chars: long>")
    def edit(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encoder, edited = load_piece_encoder(vocabulary), []
        for text, held, wanted in zip(texts, trees, changes):
            tree = CountTree(text.as_py() or "", held["chars"].values.to_numpy(), held["sums"].values.to_numpy())
            known = [e for e in wanted.as_py() or [] if e and e["start"] is not None]
            for e in sorted(reversed(known), key=lambda e: -e["start"]):  # from the end, so places hold
                tree.replace(e["start"], e["removed"] or 0, e["inserted"] or "", encoder)
            edited.append(tree)
        return pa.StructArray.from_arrays(
            [pa.array([t.text for t in edited], pa.string()), _as_arrow(edited), pa.array([t.encoded_chars for t in edited], pa.int64())],
            ["text", "tree", "encoded_chars"],
        )

    return edit(text, tree, edits)


def store_trees(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write ``doc_id``, ``text`` and ``tree`` of ``documents`` and return them as written.

    Every text is encoded here, in full. Null texts are stored as they are and count no tokens.
    """
    trees = documents.select("doc_id", "text", count_tree(F.col("text"), vocabulary).alias("tree"))
    return keep_table(trees, "token_trees")


def apply_edits(stored: DataFrame, vocabulary: str) -> DataFrame:
    """The next version of stored documents, each changed by its ``edits``.

    ``stored`` has the columns of ``store_trees`` and ``edits``. Returns ``doc_id``, the new
    ``text`` and ``tree``, ``n_tokens_before``, and ``encoded_chars``, the characters that had
    to be encoded again. Null edits change nothing, and repeated rows stay.
    """
    edited = stored.select(
        "doc_id",
        F.col("tree.sums")[1].alias("n_tokens_before"),
        edit_tree(F.col("text"), F.col("tree"), F.col("edits"), vocabulary).alias("edited"),
    )
    return edited.select("doc_id", "edited.text", "edited.tree", "n_tokens_before", "edited.encoded_chars")


def count_edited(stored: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of stored documents before and after their ``edits``.

    Returns ``doc_id``, ``n_tokens_before``, ``n_tokens``, ``n_chars`` (after) and
    ``encoded_chars``, as ``apply_edits`` finds them.
    """
    return apply_edits(stored, vocabulary).select(
        "doc_id",
        "n_tokens_before",
        F.col("tree.sums")[1].alias("n_tokens"),
        F.length("text").cast("long").alias("n_chars"),
        "encoded_chars",
    )
