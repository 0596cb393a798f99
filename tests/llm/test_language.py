import math
import re
from collections import Counter

import pytest

from railtide.llm.language import fit_language_model, identify_languages
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_rows,
    collect_and_validate_rows,
    make_documents_df,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


def get_unigrams_and_bigrams(text):
    letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [*letters, *brute_force.windows(letters, 2)]


def test_posteriors_match_naive_bayes_without_feature_hashing(spark):
    training_rows = [
        ("The cat, the hat", "en"),
        ("that", "en"),
        ("that", "en"),
        ("Le thé 42 été", "fr"),
    ]
    training_df = spark.createDataFrame(
        [*training_rows, ("ignored", None), (None, "de")], LABELLED_TEXT_SCHEMA
    )
    model = fit_language_model(training_df, orders=(1, 2), bits=20, smoothing=1e-5)
    assert model.languages == ("en", "fr")

    priors = Counter(lang for _, lang in training_rows)
    counts = {
        lang: Counter(
            gram
            for text, label in training_rows
            if label == lang
            for gram in get_unigrams_and_bigrams(text)
        )
        for lang in priors
    }
    for row in identify_languages(
        make_documents_df(spark, [(1, "te"), (2, "É!"), (3, "he"), (4, "zzz")]), model
    ).collect():
        in_vocab = [
            gram
            for gram in get_unigrams_and_bigrams(row.text)
            if any(gram in freqs for freqs in counts.values())
        ]
        joint = {
            lang: priors[lang]
            * math.prod(
                (freqs[gram] + 1e-5) / (freqs.total() + 1e-5 * 2**20)
                for gram in in_vocab
            )
            for lang, freqs in counts.items()
        }
        assert row.lang_pred == max(joint, key=joint.get)
        assert row.score == pytest.approx(
            max(joint.values()) / sum(joint.values()), rel=1e-4
        )


def test_ties_resolve_to_first_language_and_text_without_letters_is_undetermined(spark):
    model = fit_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_TEXT_SCHEMA)
    )
    rows = make_edge_case_rows()
    result_df = identify_languages(make_documents_df(spark, rows, clashing=True), model)
    for row in collect_and_validate_rows(result_df, rows, ["lang_pred", "score"]):
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"], row["score"]) == (
            ("a", 0.5) if has_letter else ("und", 0.0)
        )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], LABELLED_TEXT_SCHEMA))
    assert identify_languages(make_documents_df(spark, [(1, "words")]), model).first()[
        2:
    ] == ("und", 0.0)


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError):
        fit_language_model(
            spark.createDataFrame(
                [("x", lang) for lang in "abc"], LABELLED_TEXT_SCHEMA
            ),
            bits=24,
        )
