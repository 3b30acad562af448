import random

import pytest
from pyspark.sql import functions as F

from everwas.llm.language import identify_languages, train_language_model
from tests.building import create_df
from tests.llm.corpus import documents

WORDS_BY_LANGUAGE = {
    "en": "the and with house water through which would thinking nothing children weather".split(),
    "de": "der und nicht haus wasser durch welche würde zeitung nichts mädchen schönheit".split(),
    "ru": "и не дом вода через который было думать ничего дети погода город".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(
        random.Random(seed).choices(WORDS_BY_LANGUAGE[language], k=num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 100, seed))
        for language in WORDS_BY_LANGUAGE
        for seed in range(1, 6)
    ]
    return train_language_model(
        create_df(
            spark, [*rows, (None, "x"), ("xx", None), ("yy", "123")], LABELLED_SCHEMA
        ).coalesce(2)
    )


def test_estimates_language_mixture_and_ignores_isolated_foreign_words(spark, model):
    word_counts_per_doc = [
        {"en": 300},
        {"de": 700, "en": 300},
        {"ru": 500, "en": 300, "de": 200},
        {"de": 200_000},
    ]
    texts = [
        "\n".join(generate_language_text(*segment) for segment in word_counts.items())
        for word_counts in word_counts_per_doc
    ]
    texts += [
        f"{generate_language_text('en', 300)} mädchen zeitung",
        generate_language_text("ru", 50).upper().replace(" ", "!! "),
    ]
    *mixture_rows, foreign_words_row, uppercase_row = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    for row, word_counts in zip(mixture_rows, word_counts_per_doc):
        proportions = {
            language: count / sum(word_counts.values())
            for language, count in word_counts.items()
        }
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == (
            next(iter(proportions)),
            pytest.approx(max(proportions.values()), abs=0.02),
        )
    assert (dict(foreign_words_row.mixture), dict(uppercase_row.mixture)) == (
        {"en": 1},
        {"ru": 1},
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [None, "", " \n", "12 + 3 \N{SNOWMAN}", "́"]]
)
def test_texts_without_letters_are_undetermined(spark, model, texts):
    docs_df = documents(spark, texts).withColumns(
        {"score": F.lit("mine"), "fields": F.lit("mine")}
    )
    actual_rows = (
        identify_languages(docs_df, model)
        .select("lang_pred", "score", "mixture", "fields")
        .collect()
    )
    assert [tuple(row) for row in actual_rows] == [("und", 0, [], "mine")] * len(texts)


def test_unknown_script_scores_low_and_duplicates_get_same_prediction(spark, model):
    unknown_script_row, duplicate_row, short_text_row = identify_languages(
        documents(spark, ["日本語", "日本語", "и"]), model
    ).collect()
    assert unknown_script_row[1:] == duplicate_row[1:]
    assert (
        unknown_script_row.lang_pred in WORDS_BY_LANGUAGE
        and unknown_script_row.score < 0.6
    )
    assert short_text_row.lang_pred == "ru"


def test_training_handles_empty_input_and_enforces_max_languages(spark, model):
    assert model.languages == ("de", "en", "ru")
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, ["the house"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            create_df(spark, [("a", "a"), ("b", "b")], LABELLED_SCHEMA), max_languages=1
        )
