"""Quality rules: length, repetition, and distance from what a language usually looks like.

Each text is reduced to two histograms, of character classes and of common words. They are
compared with those of each language in the corpus by Jensen-Shannon distance; a text that
is far from every language (shouted or tabular text, symbol noise, one word over and over)
is rejected. Short texts have rough histograms, so a distance counts only above a minimum
length. Texts without a language, or in one with little text, are never measured against
themselves: fixed shares of common languages stand in. What words are common in a language
with little text is not known, so there only the character classes, which differ little
between languages, decide. All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent words of common languages, the bins of the word histogram.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    "en": "the of and to in is that it for as with was by on be at this from or are".split(),
    "es": "de la que el en y a los del se las por un para con no una su al".split(),
    "fr": "de la le et les des en un une du que est pour dans qui par sur au il".split(),
}
#: Shares of ordinary prose: of upper-case letters, digits, stops, other characters, lower-case
#: letters and words among characters and words together; of common words among the words.
PROSE = {
    "de": (
        [0.0128, 0.0004, 0.0218, 0.0, 0.81, 0.155],
        {
            "der": 0.05, "die": 0.0261, "und": 0.0211, "in": 0.0154, "den": 0.0134, "von": 0.0106, "zu": 0.0091,
            "das": 0.0088, "mit": 0.0074, "sich": 0.007, "des": 0.0059, "auf": 0.0059, "für": 0.0055, "ist": 0.0047,
            "im": 0.0045, "dem": 0.0043, "eine": 0.0042, "ein": 0.0041, "nicht": 0.0038,
        },
    ),
    "en": (
        [0.0138, 0.0006, 0.0237, 0.0, 0.7949, 0.167],
        {
            "the": 0.0503, "of": 0.0262, "and": 0.0212, "to": 0.0155, "a": 0.0127, "in": 0.0108, "is": 0.0096,
            "that": 0.0085, "it": 0.0072, "for": 0.0071, "was": 0.0062, "on": 0.006, "with": 0.0054, "as": 0.0048,
            "be": 0.0045, "by": 0.0043, "are": 0.0042, "this": 0.0041, "at": 0.0038, "from": 0.0033, "or": 0.0022,
        },
    ),
    "es": (
        [0.0135, 0.0008, 0.023, 0.0, 0.8007, 0.162],
        {
            "de": 0.0508, "la": 0.0264, "que": 0.0202, "el": 0.0151, "en": 0.0132, "y": 0.0105, "los": 0.0098,
            "se": 0.0084, "las": 0.0073, "del": 0.007, "por": 0.0063, "un": 0.0062, "con": 0.0052, "no": 0.0051,
            "una": 0.0046, "para": 0.0044, "su": 0.0043, "al": 0.0041,
        },
    ),
    "fr": (
        [0.014, 0.0008, 0.0238, 0.0, 0.7944, 0.167],
        {
            "de": 0.0508, "la": 0.0273, "le": 0.02, "et": 0.0155, "les": 0.0129, "des": 0.0111, "en": 0.0098,
            "un": 0.0088, "du": 0.0071, "une": 0.0066, "que": 0.006, "pour": 0.0059, "est": 0.0058, "dans": 0.0047,
            "qui": 0.0046, "par": 0.004, "au": 0.004, "sur": 0.004,
        },
    ),
}
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Lower-case letters, and those of scripts without case with their marks.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
#: Character classes told apart after these letters and white space are gone.
_RARE_CLASSES = {"upper": r"[\p{Lu}\p{Lt}]+", "digit": r"\p{N}+", "stop": r"[.,;:!?'’\"()-]+"}


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds of the rules; distances lie between 0 (equal) and 1 (nothing in common)."""

    min_words: int = 20
    max_repeat_percent: int = 30
    #: Code points in words from which the character classes count.
    min_chars: int = 200
    max_class_distance: float = 0.24
    #: Words from which the common words count.
    min_common_words: int = 60
    max_word_distance: float = 0.315
    #: Words and different texts from which a language has histograms of its own.
    min_language_words: int = 5_000
    min_language_texts: int = 16
    common_words: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)


def _removed(text: Column | str, pattern: str) -> Column:
    """How many characters of ``text`` match a pattern of one or more characters."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _vocabulary(limits: QualityLimits) -> dict[str, str]:
    """A character of its own for each common word."""
    words = sorted({w for own in limits.common_words.values() for w in own})
    return {word: chr(0x4E00 + k) for k, word in enumerate(words)}


def with_histograms(documents: DataFrame, limits: QualityLimits) -> DataFrame:
    """``documents`` plus ``words``, ``rare``, and the two histograms as arrays of counts."""
    codes = _vocabulary(limits)
    code_of = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    body = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    common = F.filter("words", lambda w: w.isin(*codes))
    return (
        documents.withColumn("body", body)
        .withColumn("words", F.when(F.length("body") > 0, F.split("body", r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.length("body").cast("long") - _removed("body", r"[\x20\x09-\x0D]+"))
        .withColumn("rare", F.regexp_replace("body", rf"[{_PLAIN_LETTERS}\x20\x09-\x0D]+", ""))
        .withColumn("common", F.array_join(F.transform(common, lambda w: code_of[w]), ""))
        .withColumn("rare_counts", F.array(*[_removed("rare", p) for p in _RARE_CLASSES.values()]))
        .withColumn(
            "class_counts",
            F.concat(
                F.col("rare_counts"),
                F.array(
                    F.length("rare") - F.aggregate("rare_counts", F.lit(0).cast("long"), lambda a, n: a + n),
                    F.col("word_chars") - F.length("rare"),
                    F.col("n_words"),
                ),
            ),
        )
        .withColumn(
            "word_counts",
            F.array(
                *[F.expr(f"length(common) - length(replace(common, '{c}', ''))") for c in codes.values()],
                F.col("n_words") - F.length("common"),
            ).cast("array<long>"),
        )
    )


def _shares(counts: list[int]) -> list[float]:
    return [n / max(1, sum(counts)) for n in counts]


def language_references(documents: DataFrame, limits: QualityLimits) -> dict[str, tuple[list[float], list[float]]]:
    """Character-class and common-word shares of each language, over all documents.

    Left out are documents without a language, and languages with so few words or different
    texts that one odd text could shape them. ``PROSE`` stands in for its languages where the
    documents give none. One row per language reaches the driver.
    """
    vocabulary = _vocabulary(limits)
    n_classes, n_words = len(_RARE_CLASSES) + 3, len(vocabulary) + 1
    places = [("class_counts", k) for k in range(n_classes)] + [("word_counts", k) for k in range(n_words)]
    sums = [F.expr(f"sum({counts}[{k}])") for counts, k in places]
    # Different texts seldom share one of 64 marks while they are few; copies always do.
    texts = F.expr("bit_count(bit_or(shiftleft(1L, cast(pmod(xxhash64(text), 64) as int))))")
    labelled = documents.where("lang is not null").select("lang", "text")
    references = {}
    for lang, (classes, shares) in PROSE.items():
        words = [shares.get(w, 0.0) for w in vocabulary]
        references[lang] = classes, [*words, 1 - sum(words)]
    for lang, n_texts, *counts in with_histograms(labelled, limits).groupBy("lang").agg(texts, *sums).collect():
        classes, words = [int(n) for n in counts[:n_classes]], [int(n) for n in counts[n_classes:]]
        if n_texts >= limits.min_language_texts and sum(words) >= limits.min_language_words:
            references[lang] = _shares(classes), _shares(words)
    return dict(sorted(references.items()))


def jensen_shannon(shares: Column | str, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) of an array of shares from reference shares."""

    def part(p: Column, q: Column) -> Column:
        side = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return side(p) + side(q)

    terms = F.zip_with(shares, F.expr(f"array({', '.join(f'{x!r}D' for x in reference)})"), part)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def with_repetition(measured: DataFrame) -> DataFrame:
    """Add ``n_dup_lines`` and ``n_repeat_words`` to rows that have ``text`` and ``words``."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    places = F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS)
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW_WORDS)])
    seen_twice = lambda x, k: (x["h"] == F.get("ranked", k - 1)["h"]) | (x["h"] == F.get("ranked", k + 1)["h"])
    covered = lambda p, k: F.least(F.coalesce(F.get("repeated", k + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
    none = F.array().cast("array<struct<h: long, at: int>>")
    return (
        measured.withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", F.when(F.size("hashes") > WINDOW_WORDS, F.transform(places, window)).otherwise(F.array().cast("array<long>")))
        .withColumn(
            "ranked",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
            ).otherwise(none),
        )
        .withColumn("repeated", F.sort_array(F.filter("ranked", lambda x, k: F.coalesce(seen_twice(x, k), F.lit(False)))["at"]))
        .withColumn(
            "n_repeat_words",
            F.aggregate(F.transform("repeated", covered), F.lit(0), lambda a, n: a + n).cast("long"),
        )
    )


def judge_quality(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``documents`` plus the measures of each whole text and the verdicts.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``class_distance`` and ``word_distance`` (to the nearest language), ``base_failed`` and
    ``kept``. A null text counts as empty and fails for its length. Columns of these names
    in the input are replaced.
    """
    added = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "class_distance", "word_distance", "base_failed", "kept",
    ]
    references = language_references(documents, limits)
    nearest = lambda counts, side: reduce(F.least, [jensen_shannon(counts, r[side]) for r in references.values()])
    words_known = F.col("row.lang").isNull() | F.col("row.lang").isin(*references)
    odd = (F.col("word_chars") >= limits.min_chars) & (F.col("class_distance") > limits.max_class_distance) | (
        words_known & (F.col("n_words") >= limits.min_common_words)
    ) & (F.col("word_distance") > limits.max_word_distance)
    row = F.struct(*[F.col(c) for c in documents.columns]).alias("row")
    measured = with_repetition(with_histograms(documents.select(row, "text"), limits))
    return (
        measured.withColumn("n_symbols", (F.length("rare") - F.length(F.translate("rare", SYMBOLS, ""))).cast("long"))
        .withColumn("n_classed", F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1)))
        .withColumn("class_shares", F.transform("class_counts", lambda n: n / F.col("n_classed")))
        .withColumn("word_shares", F.transform("word_counts", lambda n: n / F.greatest("n_words", F.lit(1))))
        .withColumn("class_distance", nearest("class_shares", 0))
        .withColumn("word_distance", nearest("word_shares", 1))
        .withColumn(
            "base_failed",
            (F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & ~odd)
        # One measured row each. A later filter stays above this step; pushed below the
        # measures it would repeat them once for each use.
        .select("row", F.explode(F.array(F.struct(*added))).alias("measured"))
        .select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in added], "measured.*")
    )


def keep_good(documents: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their columns as they are."""
    row = F.struct(*[F.col(c) for c in documents.columns]).alias("whole")
    judged = judge_quality(documents.select("lang", "text", row), limits)
    return judged.where("kept").select("whole.*")
