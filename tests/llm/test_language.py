import numpy as np

from llm_helpers import table
from linecraft.llm import language

#: Everyday sentences, made up for the test.
SENTENCES = {
    "en": "the weather was fine and they went for a walk through the old town before the shops had opened".split(),
    "de": "das wetter war schön und sie gingen durch die alte stadt bevor die geschäfte geöffnet hatten".split(),
    "es": "el tiempo era bueno y ellos pasearon por la ciudad vieja antes de que abrieran las tiendas".split(),
}


def sampled(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    langs = [list(SENTENCES)[i % 3] for i in range(n)]
    return table(spark, [" ".join(rng.choice(SENTENCES[lang], 12)) for lang in langs], langs)


def test_unseen_texts_are_recognised(spark):
    model = language.train_language_model(sampled(spark, 600))
    unseen = sampled(spark, 300, seed=1)
    rows = language.identify_language(unseen, model).collect()
    truth = {r.doc_id: r.lang for r in unseen.collect()}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.keep_identified(unseen, model).count() > 290


def test_texts_without_letters_are_unknown(spark, odd):
    model = language.train_language_model(sampled(spark, 300))
    found = {r.doc_id: r for r in language.identify_language(odd, model).collect()}
    assert len(found) == 10
    for i in (0, 1, 2, 9):
        assert (found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True)
    assert found[8].lang_pred in SENTENCES
    kept = language.keep_identified(odd, model)
    assert kept.columns == odd.columns and {0, 1, 2, 9}.isdisjoint(r.doc_id for r in kept.collect())


def test_no_labels_give_no_languages(spark, odd):
    for docs in (odd.limit(0), odd.filter("lang is null")):
        model = language.train_language_model(docs)
        assert model.languages == [] and model.predict("text") == ("und", 0.0, True)


def test_without_labels_texts_with_letters_stay(spark):
    docs = table(spark, ["some text", "12 + 3", None, "ein Text"], [None] * 4)
    kept = language.keep_identified(docs, language.train_language_model(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_long_texts_count_as_a_whole(monkeypatch):
    text = "Some text, with words. " * 500
    whole = language.subwords(text)
    monkeypatch.setattr(language, "CHUNK", 1000)
    assert abs(language.subwords(text) - whole).sum() < 0.02 * whole.sum()
