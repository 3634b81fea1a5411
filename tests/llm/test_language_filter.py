"""The language filter judges a text by the language that it is identified as."""

import numpy as np

from demandlens.llm.language import LanguageModel, ngram_shares

# Sentences made up for the test.
WORDS = {"en": "the weather is fine and they went with their friends to the old house".split(),
         "fr": "les enfants sont dans une belle maison avec leurs amis pour manger du pain".split()}


def test_texts_fit_their_own_language_only():
    draw = np.random.default_rng(3)
    languages = [x for x in WORDS for _ in range(40)]
    rows = np.array([ngram_shares(" ".join(draw.choice(WORDS[x], 60))) for x in languages])
    model = LanguageModel.fit(rows, languages)
    found, _ = model.predict(rows)
    assert list(found) == languages
    assert model.fits(rows, found).all()
    assert not model.fits(rows, np.array(languages[::-1], object)).any()
