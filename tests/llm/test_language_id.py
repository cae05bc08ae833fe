"""Test language identification on synthetic languages, multilingual text and held-out documents."""

from random import Random
from zlib import crc32

import pytest

from namepoll.llm.language_id import fit_language_profiles, identify_languages
from namepoll.llm.queries import document_languages
from tests.llm.support import make_random_words, make_documents_df, write_corpus
from tests.support import create_dataframe, collect_sorted_rows, run_sql

ALPHABETS = {
    "aa": "aeiklmnst",
    "bb": "aeoubdgrst",
    "cc": "éèaiocvlrn",
    "dd": "абвгдеиклм",
}
VOCABULARIES = {
    lang: make_random_words(Random(lang), 300, alphabet)
    for lang, alphabet in ALPHABETS.items()
}


def prose(lang, num_words, seed=0):
    return " ".join(Random(seed).choices(VOCABULARIES[lang], k=num_words)) + ". "


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (prose(lang, 100, seed), lang) for lang in VOCABULARIES for seed in range(1, 30)
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("12 34", "no letters")]
    return fit_language_profiles(
        create_dataframe(spark, rows, "text string, lang string")
    )


def predict_languages(spark, profiles, texts):
    return sorted(
        identify_languages(make_documents_df(spark, texts), profiles).collect()
    )


def test_detects_languages_and_proportions_in_multilingual_text(spark, profiles):
    mixtures = [{"bb": 300}, {"aa": 210, "cc": 90}, {"dd": 150, "bb": 100, "aa": 60}]
    mixtures.append({"aa": 20_000, "bb": 30_000})
    docs = [
        {lang: prose(lang, num_words) for lang, num_words in mixture.items()}
        for mixture in mixtures
    ]
    for row, segments in zip(
        predict_languages(spark, profiles, ["".join(x.values()) for x in docs]), docs
    ):
        byte_sizes = {lang: len(text.encode()) for lang, text in segments.items()}
        proportions = {
            lang: size / sum(byte_sizes.values()) for lang, size in byte_sizes.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.04)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.04)


def test_ignores_single_foreign_word(spark, profiles):
    [row] = predict_languages(
        spark, profiles, [prose("aa", 80) + prose("bb", 1) + prose("aa", 80, 1)]
    )
    assert dict(row.languages) == {"aa": 1}


def test_texts_without_letters_are_undetermined(spark, profiles):
    *no_letter_rows, uppercase_row, unseen_script_row = predict_languages(
        spark, profiles, [None, "", " \n", "12 € 😀", prose("cc", 20).upper(), "字"]
    )
    assert profiles.languages == sorted(VOCABULARIES)
    assert [tuple(row[1:]) for row in no_letter_rows] == [("und", 0, [])] * 4
    assert uppercase_row.lang_pred == "cc" and uppercase_row.score > 0.95
    assert unseen_script_row.lang_pred in VOCABULARIES and unseen_script_row.score < 0.5


def test_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_profiles(
            create_dataframe(spark, ["ab", "cd"], "text string, lang string"), 1
        )


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path_factory):
    def predict_with_label(held_out_label):
        langs = [sorted(VOCABULARIES)[doc_id % 4] for doc_id in range(60)]
        labels = [
            lang if crc32(b"%d" % doc_id) % 5 else held_out_label
            for doc_id, lang in enumerate(langs)
        ]
        rows = [
            (doc_id, prose(langs[doc_id], 30, doc_id), labels[doc_id], held_out_label)
            for doc_id in range(60)
        ]
        data_dir = write_corpus(tmp_path_factory.mktemp("labels"), documents=rows)
        return collect_sorted_rows(document_languages(spark, data_dir))

    assert predict_with_label("zz") == predict_with_label(None)


def test_held_out_accuracy(spark, supplied_dir):
    labels = dict(
        run_sql(supplied_dir, "SELECT doc_id, lang FROM documents WHERE lang NOT NULL")
    )
    predictions_df = document_languages(spark, supplied_dir)
    rows = predictions_df.filter("held_out and lang_pred != 'und'").collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0 and all(
        0 <= row.score <= 1 for row in rows
    )
