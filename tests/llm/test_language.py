import random
import zlib

import numpy as np

from holdfast.llm import language, reports
from holdfast.llm.language import fit_language_model, identify_languages
from holdfast.runtime.limits import create_small_dataframe
from tests.helpers import read_pandas_table
from tests.llm.corpora import make_edge_case_table, collect_by_id, with_edge_case_texts

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ka lo mi na su", "bb": "ver ung sch ein tz", "cc": "да но ри ст ко"}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def labelled(spark, num_partitions: int = 2):
    labels = ["aa"] * 600 + ["bb"] * 100 + ["cc"] * 15
    rows = [
        (doc_id, generate_language_text(lang, 1 + doc_id % 40, doc_id), lang)
        for doc_id, lang in enumerate(labels)
    ]
    invalid_rows = [
        (-1, None, "dd"),
        (-2, "123", "ee"),
        (-3, generate_language_text("aa", 9), None),
        (None, "abc", "ff"),
        rows[0],
    ]
    return create_small_dataframe(
        spark, rows + invalid_rows, "doc_id bigint, text string, lang string"
    ).repartition(num_partitions)


def test_row_limited_fit_learns_rare_languages_and_rejects_unknown_ones(spark):
    model = fit_language_model(labelled(spark), max_fit_rows=200)
    assert model.languages == ("aa", "bb", "cc")
    assert (
        model.embeddings
        == fit_language_model(labelled(spark, 7), max_fit_rows=200).embeddings
    ).all()

    lang_by_text = {
        generate_language_text(lang, 20, 9999).upper(): lang for lang in SYLLABLES
    }
    lang_by_text[
        f"{generate_language_text('aa', 30_000)} {generate_language_text('bb', 90_000)}"
    ] = "bb"
    texts = with_edge_case_texts(
        [*lang_by_text, "ζωή θάλασσα φως", "12 + 34 = ²", "5 µ"]
    )
    predictions = collect_by_id(
        identify_languages(make_edge_case_table(spark, texts), model)
    )
    assert predictions.keys() == texts.keys()
    for doc_id, text in texts.items():
        lang, score, rejected = predictions[doc_id]
        if text in lang_by_text:
            assert (lang, rejected) == (lang_by_text[text], False) and 0.8 < score <= 1
        elif not any(map(str.isalpha, text or "")):
            assert (lang, score, rejected) == ("und", 0, True)
        else:
            assert lang in SYLLABLES and (rejected or not text.startswith("ζωή"))


def test_chunking_does_not_change_ngrams(monkeypatch):
    text = "İİİ " + generate_language_text("bb", 50)
    expected = language._Bag.of(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(expected, language._Bag.of(text))
    assert np.array_equal(expected, language._Bag.of(text + "     "))


def test_handles_empty_training_and_prediction_input(spark):
    model = fit_language_model(make_edge_case_table(spark, {}))
    assert collect_by_id(
        identify_languages(make_edge_case_table(spark, {1: "words"}), model)
    ) == {1: ("und", 0, True)}
    assert (
        collect_by_id(identify_languages(make_edge_case_table(spark, {}), model)) == {}
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    predictions = (
        reports.predicted_languages(spark, small_dir)
        .toPandas()
        .merge(read_pandas_table(small_dir, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    is_correct = held_out.lang_pred == held_out.lang
    assert is_correct.mean() > 0.95
    assert abs(held_out.score.mean() - is_correct.mean()) < 0.03
    assert is_correct[~held_out.rejected].mean() >= is_correct.mean()
    assert held_out.rejected.mean() < 0.05
