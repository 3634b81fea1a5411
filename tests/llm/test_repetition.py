"""Runs of repeated words against a search of every period. All texts are made up for the test."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from demandlens.llm import repetition


def runs_by_period(words):
    """Every run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if at > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 30])) + 1 for _ in range(draw.choice([0, 1, 5, 6, 8, 30, 80]))]
    if len(words) > 8:
        start = draw.randrange(len(words) // 2)
        period = 1 + draw.randrange((len(words) - start) // 4)
        words = words[:start] + [words[start + k % period] for k in range(len(words) - start)] + words[:5]
    return words


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(3)
    for _ in range(1500):
        words = looping_words(draw)
        assert repetition.find_runs(np.array(words, np.int64)) == runs_by_period(words)


def test_block_copies_are_the_places_that_agree():
    words = np.random.default_rng(2).integers(1, 3, 400)
    for size in (1, 2, 4, 8):
        starts = np.arange(0, 400 - size + 1, 2 * size)
        padded = np.concatenate([words, np.zeros(3 * size, int)])
        expected = {
            (b, d) for b in starts.tolist() for d in range(size, 2 * size)
            if (padded[b : b + size] == padded[b + d : b + d + size]).all()
        }
        assert set(zip(*(x.tolist() for x in repetition.block_copies(words, starts, size)))) == expected


TEXTS = [
    None, "", " \n\t ", "one two", "a a a a a a", "a a a a a", " x\x0by\x0cx y x\ny x y end", "so it goes " * 4,
    "é 中 " * 5 + "a\x1cb \x85 d", "x " * 9 + "y " * 9, "same text again and " * 30_000, "w" * 300_000, "so it goes " * 4,
]


def expected_row(number, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [(0, 120_000, 4)] if len(words) > 50_000 else runs_by_period(words)
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
    digest = lambda x: sha256(x.encode()).hexdigest()
    return (
        number, len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
        digest("".join("%d,%d,%d\n" % run for run in runs)),
        digest(" ".join(word for k, word in enumerate(words) if k not in dropped)),
    )


def test_documents_with_odd_texts(spark):
    schema = "doc_id long, text string, found string, start string, runs string"
    rows = [*enumerate(TEXTS), (None, "go " * 7)]
    table = spark.createDataFrame([(*row, "f", "s", "r") for row in rows], schema)
    found = [tuple(row) for row in repetition.repetition_digests(table).collect()]
    assert sorted(found, key=repr) == sorted((expected_row(*row) for row in rows), key=repr)
    assert repetition.repetition_digests(table.limit(0)).collect() == []


@pytest.mark.parametrize("text, collapsed", [("a b a b a b a b c", "a b c"), ("no no no no no no", "no"), ("a b a b", "a b a b")])
def test_collapsed_text_keeps_the_first_period(spark, text, collapsed):
    table = spark.createDataFrame([(text,)], "text string")
    assert table.select(repetition.find_repetition(table.text)["collapsed"]).first()[0] == collapsed
