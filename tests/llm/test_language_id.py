"""Language identification on documents not trained on."""

from __future__ import annotations

import random

from tidemark.llm.language_id import learn_languages, predict_languages


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    letters = {"aa": "aeioustr", "bb": "aeioukzw", "cc": "абвгдеё"}  # made-up languages
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(rng.randint(8, 60)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(letters), k=600))]
    docs = spark.createDataFrame(rows + [(700, None, "aa"), (701, "12 !?", None), (702, "", "bb"), (703, "é", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 400 OR doc_id >= 700"))
    assert model.languages == ["aa", "bb", "cc"]
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    right = [found[i].language.lang == found[i].lang for i in range(400, 600)]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.language.score <= 1 for r in found.values())
    assert [found[i].language.lang for i in (700, 701, 702)] == ["und"] * 3
    assert found[703].language.lang in model.languages


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert predict_languages(docs, learn_languages(docs)).first().language.lang == "und"
