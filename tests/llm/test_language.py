"""Language of texts: accuracy on texts that the model never saw, and odd rows."""

from __future__ import annotations

import random

import pytest

from ecopanel.llm import language

# Syllables of languages made up for the test; xa and xb share most of theirs.
SYLLABLES = {
    "xa": ["ta", "ri", "no", "ke", "lu"],
    "xb": ["ta", "ri", "no", "shö", "ßem"],
    "xc": ["жа", "ло", "ми", "те", "ну"],
    "xd": ["漢", "字", "本", "語", "学"],
}


def made_up_text(rnd: random.Random, name: str, n: int) -> str:
    word = lambda: "".join(rnd.choices(SYLLABLES[name], k=rnd.randint(1, 4)))
    return ("" if name == "xd" else " ").join(word() for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(2)
    rows = [(made_up_text(rnd, name, rnd.randint(1, 80)), name) for name in SYLLABLES for _ in range(60)]
    rows += [(None, "xa"), ("", "xa"), ("12 !", "xb"), ("ta ri", None)] + [("ta ta ta", "xa")] * 30
    return language.fit(spark.createDataFrame(rows, "text string, lang string"), size=400)


def test_unseen_texts_get_their_language(spark, model):
    rnd = random.Random(9)
    rows = [(name, made_up_text(rnd, name, 12).upper(), 1.0) for name in SYLLABLES for _ in range(50)]
    found = language.identify(spark.createDataFrame(rows, "language_was string, text string, score double"), model)
    assert found.columns == ["language_was", "text", "language", "score"]
    right = [r["language"] == r["language_was"] for r in found.collect()]
    assert len(right) == 200 and sum(right) >= 194


def test_unknown_words_fall_back_to_shorter_pieces(model):
    assert "shöshöshöshöshö" not in model.words
    best = lambda word: model.languages[int(model.weigh(word).argmax())]
    assert best("shöshöshöshöshö") == "xb"
    assert best("жzzzzж") == "xc"
    assert (model.weigh("qqq") == model.prior).all()


def test_odd_texts(spark, model):
    rows = [(1, None), (1, ""), (2, " 12 ²½ _!? "), (3, "ТЕНУ " * 40_000), (None, "漢" * 100_000)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = [(r["language"], round(r["score"], 6)) for r in language.identify(docs, model).collect()]
    assert found == [("und", 0.0)] * 3 + [("xc", 1.0), ("xd", 1.0)]
    assert language.identify(docs.limit(0), model).count() == 0


def test_model_of_nothing_knows_no_language(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    found = language.identify(spark.createDataFrame([("ta ri",)], "text string"), model).collect()
    assert [tuple(r) for r in found] == [("ta ri", "und", 0.0)]
