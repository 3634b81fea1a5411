"""Language identification in two steps: language family, then languages within it.

A text becomes the square roots of its character n-gram shares (hashed, letters only). A
softmax regression over these picks the family; inside the family, one-versus-one linear
support vector machines vote between each two languages, which keeps close relatives apart
without teaching every machine about distant ones. Both are fitted in numpy on a bounded
sample of labelled rows and applied to every whole text in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

UNDETERMINED = "und"
#: Hash bins of the n-gram features.
BINS = 1 << 12
#: Families of common language codes; a language missing here is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
#: ASCII letters and all bytes of longer characters; everything else parts words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def ngram_shares(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of hashed 1- to 3-gram shares of a text's letters."""
    words = b" ".join((text or "").lower().encode().translate(_LETTERS).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(BINS, np.int64)
    for size in (1, 2, 3):
        if codes.size >= size:
            grams = np.full(codes.size - size + 1, size, np.uint32)
            for at in range(size):
                grams = (grams << np.uint32(8)) | codes[at : at + grams.size]
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BINS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def _descend(gradient, shape: tuple[int, ...], steps: int = 400, rate: float = 1.0) -> np.ndarray:
    """Minimum of a smooth convex loss by accelerated gradient steps."""
    weights = ahead = np.zeros(shape)
    for step in range(steps):
        moved = ahead - rate * gradient(ahead)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights


def fit_softmax(rows: np.ndarray, classes: np.ndarray, n_classes: int, decay: float = 1e-4) -> np.ndarray:
    """Weights (features + bias, classes) of a softmax regression with balanced classes.

    Weights are sums of rows, so the descent runs over one factor per row and the rows' inner
    products, which are far fewer than the features.
    """
    wanted, products = np.eye(n_classes)[classes], rows @ rows.T
    weight = (1 / np.maximum(1, wanted.sum(0)))[classes][:, None] / n_classes
    return rows.T @ _descend(lambda a: weight * (softmax(products @ a) - wanted) + decay * a, wanted.shape)


def fit_svm(rows: np.ndarray, signs: np.ndarray, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, found the same way."""
    products = rows @ rows.T
    weight = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    return rows.T @ _descend(
        lambda a: decay * a - weight * signs * np.maximum(0, 1 - signs * (products @ a)), signs.shape
    )


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])


def _usual_shares(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    means = np.array([(rows[labels == x].astype(np.float64) ** 2).mean(axis=0) for x in np.unique(labels)])
    return np.log(0.99 * means + 0.01 / BINS)


def _fit_to(usual: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of each text's n-grams in the language that suits it best.

    It hardly depends on the length of a text, and not on how many languages there are.
    """
    return (rows.astype(np.float64) ** 2 @ usual.T).max(axis=1)


def _fit_usual(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Usual n-gram shares, and the least fit that a text in a learned language has.

    Each half of the rows is measured by the other. The limit lies as far below the worst of
    them as that lies below the median.
    """
    half, fits = np.arange(len(labels)) % 2, []
    for side in (0, 1):
        held_out = (half != side) & np.isin(labels, labels[half == side])
        if held_out.any():
            fits.extend(_fit_to(_usual_shares(rows[half == side], labels[half == side]), rows[held_out]))
    return _usual_shares(rows, labels), 2 * min(fits) - float(np.median(fits)) if fits else -np.inf


@dataclass
class LanguageModel:
    """Fitted families and pairwise machines; small enough to travel with the tasks."""

    families: dict[str, list[str]]
    family_weights: np.ndarray | None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    #: Logarithms of the usual n-gram shares of each language, and the least fit to them.
    usual: np.ndarray | None = None
    least_fit: float = -np.inf

    @classmethod
    def fit(cls, rows: np.ndarray, languages: list[str]) -> LanguageModel:
        """Fit from n-gram shares and their languages; no rows give a model that knows none."""
        families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            families.setdefault(family_of(language), []).append(language)
        if not families:
            return cls({}, None)
        labels, usual, least_fit = np.array(languages), *_fit_usual(rows, np.array(languages))
        rows = _with_bias(rows).astype(np.float64)
        names = list(families)
        classes = np.array([names.index(family_of(x)) for x in languages])
        model = cls(families, fit_softmax(rows, classes, len(names)), usual=usual, least_fit=least_fit)
        for members in families.values():
            for a, b in combinations(members, 2):
                own = (labels == a) | (labels == b)
                model.pairs[a, b] = fit_svm(rows[own], np.where(labels[own] == a, 1.0, -1.0))
        return model

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language and score (0 to 1) of each row of n-gram shares."""
        rows = _with_bias(rows)
        family = softmax(rows @ self.family_weights)
        best, names = family.argmax(axis=1), list(self.families)
        found, scores = np.empty(len(rows), object), family.max(axis=1)
        for k in np.unique(best):
            own, members = np.flatnonzero(best == k), self.families[names[k]]
            wins = np.ones((len(members), len(members), own.size))
            for (a, b), weights in self.pairs.items():
                if a in members:
                    i, j = members.index(a), members.index(b)
                    wins[i, j] = 1 / (1 + np.exp(-np.clip(4 * (rows[own] @ weights), -50, 50)))
                    wins[j, i] = 1 - wins[i, j]
            votes = (wins > 0.5).sum(axis=1) + wins.mean(axis=1) / 2  # equal votes: the clearer wins
            winner = votes.argmax(axis=0)
            found[own] = np.array(members, object)[winner]
            scores[own] *= wins.min(axis=1)[winner, np.arange(own.size)]
        return found, np.clip(scores, 0, 1)

    def fits(self, rows: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Whether each row of n-gram shares is as usual in the language given for it."""
        usual = dict(zip(sorted(x for members in self.families.values() for x in members), self.usual))
        fit = np.empty(len(rows))
        for language in set(languages):
            own = languages == language
            fit[own] = _fit_to(usual[language][None], rows[own])
        return fit >= self.least_fit


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([ngram_shares(t.as_py()) for t in texts], np.float32).reshape(-1, BINS)


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400) -> LanguageModel:
    """Fit on at most ``rows_per_language`` rows of each language of ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or language are
    left out. The sample is the rows with the smallest hashed ids, whatever the partitions.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.fit(np.empty((0, BINS)), [])
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2 * rows_per_language + 20) / n))]
    )
    drawn = known.where(order < share[F.col("lang")] * (1 << 30)).withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    )

    @F.arrow_udf("binary")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in _features(texts)], pa.binary())

    sample = drawn.where(F.col("place") <= rows_per_language).select("lang", "doc_id", shares("text").alias("shares"))
    rows = sorted(sample.collect(), key=lambda r: (r["lang"], str(r["doc_id"]), bytes(r["shares"])))
    return LanguageModel.fit(
        np.frombuffer(b"".join(bytes(r["shares"]) for r in rows), np.float32).reshape(-1, BINS),
        [r["lang"] for r in rows],
    )


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``und`` with score 0 for a null text, a text without any letter, and a model that has
    learned no language.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if model.families and any(map(str.isalpha, t.as_py() or ""))]
        for start in range(0, len(known), 512):
            own = known[start : start + 512]
            languages[own], scores[own] = model.predict(_features([texts[i] for i in own]))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return identify(text)


def in_learned_language(text: Column, model: LanguageModel) -> Column:
    """Whether a text has letters and is in one of the languages that the model has learned.

    The family and then the language are identified as in :func:`language_of`; the text's n-grams
    must also fit that language, since every text gets the likeliest one. For a model that has
    learned none, letters are enough.
    """

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        known = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
        for start in range(0, len(texts) if model.families else 0, 512):
            own = start + np.flatnonzero(known[start : start + 512])
            if own.size:
                rows = _features([texts[int(i)] for i in own])
                known[own] = model.fits(rows, model.predict(rows)[0])
        return pa.array(known)

    return judge(text)


def identify_languages(documents: DataFrame, labelled: DataFrame, rows_per_language: int = 400) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, learned from ``labelled``.

    Only the text enters a prediction. Repeated rows stay and get equal results.
    """
    model = fit_language_model(labelled, rows_per_language)
    return documents.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")
