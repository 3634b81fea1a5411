"""Stretches of text that repeat themselves: passages said four or more times in a row.

A run is a longest stretch of words that equals itself moved by ``period`` words, for the
smallest such period, and that holds at least ``LEAST_REPEATS`` periods.

Runs are found by block convolution. For periods from L to 2L, with L a power of two, every run
covers one of the blocks of L words that start at multiples of 2L, and the words after that
block hold a copy of it one period away. The sum of squared differences between the block and
each place in the following window is zero exactly there; a number-theoretic transform gives all
these sums at once in whole numbers modulo a prime. Each zero names a place and a period, from
which the stretch is followed word by word in both directions.

Two shortcuts lose nothing. A block with a word that does not come again within 2L words has no
copy in its window. And a copy that lies wholly inside a run of smaller period belongs to it, so
that a block whose window does is skipped.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6
#: A prime with roots of unity for transforms of up to 2^27 words; 31 generates its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Words that are transformed at once.
CHUNK = 1 << 20

RUN = "struct<start: long, length: long, period: long>"
Run = tuple[int, int, int]


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    found = np.ones(1, np.uint64)
    while found.size < size // 2:
        found = np.concatenate([found, found * np.uint64(pow(root, found.size, PRIME)) % PRIME])
    return found


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    width = size
    while width > 1:
        low, high = np.split(rows.reshape(count, -1, width), 2, axis=2)
        turned = (low + PRIME - high) * _powers(width, inverse) % PRIME
        rows, width = np.concatenate([(low + high) % PRIME, turned], axis=2), width // 2
    return rows.reshape(count, size)


def _restore(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform, in bit-reversed order, is given."""
    count, size = rows.shape
    width = 2
    while width <= size:
        low, high = np.split(rows.reshape(count, -1, width), 2, axis=2)
        high = high * _powers(width, True) % PRIME
        rows, width = np.concatenate([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2), 2 * width
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def block_copies(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words at ``starts`` and the distances from ``size`` to ``2 * size - 1``
    at which a copy follows, as two parallel arrays; ``words`` are numbers from 1."""
    padded = np.concatenate([words, np.zeros(3 * size, words.dtype)]).astype(np.uint64)
    blocks, distances = [], []
    rows = max(1, CHUNK // (2 * size))
    for first in range(0, starts.size, rows):
        some = starts[first : first + rows]
        window = padded[some[:, None] + np.arange(size, 3 * size)]
        block = np.zeros_like(window)
        block[:, :size] = padded[some[:, None] + np.arange(size)]
        products = _restore(_transform(window) * _transform(block, inverse=True) % PRIME)[:, :size]
        sums = np.cumsum(np.pad(window**2 % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = sums[:, size : 2 * size] - sums[:, :size] + (block**2 % PRIME).sum(axis=1, keepdims=True)
        row, lag = np.nonzero(squares % PRIME == 2 * products % PRIME)
        blocks.append(some[row])
        distances.append(lag + size)
    return np.concatenate(blocks), np.concatenate(distances)


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items of two equally long arrays agree."""
    done, size = 0, 64
    while done < left.size:
        differ = left[done : done + size] != right[done : done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return left.size


def find_runs(words: np.ndarray) -> list[Run]:
    """Runs (start, length, period) of a sequence of numbers from 1."""
    count = words.size
    order = np.argsort(words, kind="stable")
    gaps = np.full(count, count + 1)
    again = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][again]] = np.diff(order)[again]
    single = np.flatnonzero(gaps > count // LEAST_REPEATS)  # these words end every run
    longest = int(np.diff(single, prepend=-1, append=count).max(initial=0)) if count else 0
    covered, runs, size = np.zeros(count, np.int64), [], 1
    while size * (LEAST_REPEATS - 1) <= longest:
        starts = np.arange(0, count - size + 1, 2 * size)
        widest = gaps[starts[:, None] + np.arange(size)].max(axis=1) if size < 8 else np.maximum.reduceat(
            gaps, np.stack([starts, np.minimum(starts + size, count - 1)], axis=1).ravel()
        )[::2]
        starts = starts[(widest < 2 * size) & (covered[starts] < starts + 3 * size - 1)]
        found = []
        if starts.size:
            blocks, periods = block_copies(words, starts, size)
            fresh = blocks + size + periods > covered[blocks]
            order = np.lexsort([blocks[fresh], periods[fresh]])
            known = (0, 0)
            for at, period in zip(blocks[fresh][order].tolist(), periods[fresh][order].tolist()):
                if known[0] == period and at < known[1]:
                    continue
                ahead = _agreement(words[at : count - period], words[at + period :])
                if ahead < size:
                    continue  # equal only modulo the prime
                behind = _agreement(words[:at][::-1], words[period : at + period][::-1])
                known = (period, at + ahead)
                if ahead + behind + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    found.append((at - behind, ahead + behind + period, period))
        for start, length, _ in found:
            np.maximum(covered[start : start + length], start + length, out=covered[start : start + length])
        runs += found
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _strongest(runs: list[Run]) -> Run | None:
    return max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)


def repeated_stretches(texts: pa.Array) -> pa.Array:
    """Runs, strongest run and text without repetitions of each text."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, ends = split.flatten(), np.asarray(split.offsets)[1:] - split.offsets[0].as_py()
    filled = np.asarray(pc.not_equal(words, ""))
    ends = np.concatenate([[0], np.cumsum(filled)])[ends]
    words = words.filter(pa.array(filled))
    counts = np.diff(ends, prepend=0)
    numbers = np.asarray(words.dictionary_encode().indices).astype(np.int64) + 1
    breaks = len(words) + 1 + np.arange(ends.size)  # a number of its own behind each text
    runs, begins = [[] for _ in counts], ends - counts + np.arange(ends.size)
    kept = np.zeros(len(words) + 1, np.int64)
    for start, length, period in find_runs(np.insert(numbers, ends, breaks)):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        runs[text].append((start - int(begins[text]), length, period))
        kept[start - text + period] += 1
        kept[start - text + length] -= 1
    stays = np.cumsum(kept[:-1]) == 0
    offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(stays)])[ends]]).astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(stays))), " ")
    item = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    as_row = lambda run: run and dict(zip(("start", "length", "period"), run))
    return pa.StructArray.from_arrays(
        [
            pa.array([[as_row(run) for run in found] for found in runs], pa.list_(item)),
            pa.array([as_row(_strongest(found)) for found in runs], item),
            collapsed.cast(pa.string()),
        ],
        ["runs", "strongest", "collapsed"],
    )


def find_repetition(text: Column) -> Column:
    """What repeats in each text, as a struct.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run, by start
    and period; ``strongest`` is the one that holds the most periods (ties: the first, then the
    shorter period), null without runs; ``collapsed`` is the text's words, joined by single
    spaces, without what each run says after its first period. Words end at ASCII white space.
    A null or empty text has no runs and an empty ``collapsed``.
    """

    @F.arrow_udf(f"struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>")
    def repetition(texts: pa.Array) -> pa.Array:
        return repeated_stretches(texts)

    return repetition(text)


def repetition_digests(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of runs, the strongest run and digests of runs and collapsed text per document."""
    found = documents.select(F.col(id_column), find_repetition(F.col(text_column)).alias("found"))
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    strongest = F.col("found.strongest")
    return found.select(
        id_column,
        F.size("found.runs").cast("long").alias("n_runs"),
        *[strongest[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * strongest["length"] / strongest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )
