"""Test language identification on held-out documents and against a reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tonelake.llm.jobs import document_languages
from tonelake.llm.language import (
    UNSEEN_PSEUDOCOUNT,
    WORD,
    LanguageModel,
    filter_by_language,
)

LABELLED_ROWS = [
    (n, generate_text(n, 40 + 9 * len(lang * n), lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 3)
]
LABELLED_ROWS += [
    (20, "ka" * 99, "aa"),
    (21, None, "aa"),
    (22, "unlabelled words", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.train(documents(spark, LABELLED_ROWS))


def predict_languages(
    spark, model: LanguageModel, texts: list[str]
) -> list[tuple[str, float]]:
    predictions_df = model.identify(documents(spark, list(enumerate(texts))))
    return [
        row[1:]
        for row in sorted(predictions_df.select("doc_id", "lang", "score").collect())
    ]


def features(word: str, size: int) -> list[str]:
    padded = f" {word} "
    ngrams = [padded[start : start + size] for start in range(len(padded) - size + 1)]
    return [word] if size == WORD else [ngram for ngram in ngrams if ngram != " "]


def plain_scores(text: str) -> dict[str, float]:
    sizes = (WORD, 4, 3, 2, 1)
    counts = defaultdict(Counter)
    for _, training_text, lang in LABELLED_ROWS[:-2]:
        for size in sizes:
            counts[size, lang].update(
                f for word in training_text.split() for f in features(word, size)
            )
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in text.split():
        for size in sizes:
            known_features = [
                f
                for f in features(word, size)
                if any(counts[size, lang][f] for lang in scores)
            ]
            unseen_prob = UNSEEN_PSEUDOCOUNT / max(
                counts[size, lang].total() for lang in scores
            )
            for lang in scores:
                probs = (
                    counts[size, lang][f] / counts[size, lang].total() or unseen_prob
                    for f in known_features
                )
                scores[lang] += sum(
                    math.log(prob) / len(known_features) for prob in probs
                )
            if known_features:
                break
    return scores


def test_accuracy_on_held_out_documents(spark, test_data):
    labels = dict(load_test_rows(test_data, "documents", "doc_id", "lang"))
    rows = document_languages(spark, str(test_data / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


@pytest.mark.parametrize("held_words", [0, 60, 300_000])
def test_backoff_scores_match_reference(spark, held_words):
    texts = [
        "ka",
        "kakikutatomi",
        "xberx",
        "qöq",
        "ka ber xyz",
        "нетоx ka zu",
        "ka" * 99,
    ]
    texts += ["ber" * 10_000 + "ka" * 15_000, "xberx xberx kakikutatomi"]
    texts += ["ka " * 40 + "xungx " * count for count in (5, 20, 40, 60, 200)]
    texts += [
        f"{generate_text(n, n, 'aa')} {generate_text(n, n, 'bb')}" for n in range(1, 12)
    ]
    expected = []
    for scores in map(plain_scores, texts):
        best_lang = max(scores, key=scores.get)
        probability = 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )
        expected.append((best_lang, pytest.approx(probability, abs=1e-5)))
    model = LanguageModel.train(documents(spark, LABELLED_ROWS), held_words=held_words)
    assert predict_languages(spark, model, texts) == expected


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark, model
):
    predictions = predict_languages(spark, model, ["", "12 + 3 😀 \u0301", "漢字"])
    assert predictions == [("und", 0), ("und", 0), ("aa", pytest.approx(1 / 3))]


def test_duplicate_rows_score_the_same_as_a_single_row(spark, model):
    rows = [(None, "qöq"), (None, "qöq"), (1, "qöq")]
    predictions = collect_sorted_tuples(
        model.identify(documents(spark, rows)), "lang", "score"
    )
    assert predictions == 3 * predictions[:1] and predictions[0][1] < 1


def test_limits_in_memory_vocabulary_but_retains_all_features(spark):
    capped_model = LanguageModel.train(documents(spark, LABELLED_ROWS), held_words=60)
    assert 0 < len(capped_model.frequent.words) <= 60
    words = {word for _, text, _ in LABELLED_ROWS[:-2] for word in text.split()}
    expected_features = {
        (size, f) for word in words for size in range(5) for f in features(word, size)
    }
    assert (
        set(collect_sorted_tuples(capped_model.features, "size", "feature"))
        == expected_features
    )
    predictions = predict_languages(
        spark, capped_model, [generate_text(99, 20, lang) for lang in SYLLABLES]
    )
    assert [lang for lang, _ in predictions] == [*SYLLABLES]


def test_filter_keeps_known_languages_and_preserves_schema(spark, model):
    docs = documents(
        spark, [*edge_case_rows(), (1, "漢字 かな"), (2, generate_text(2, 30, "cc"))]
    )
    filtered_df = filter_by_language(
        docs.filter("doc_id is null or doc_id not in (903, 904)"), model
    )
    assert filtered_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        2,
        907,
        907,
        907,
        2**63 - 1,
        None,
        None,
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs, model, wanted=["cc"]), "doc_id", "found"
    ) == [(2, "found")]


def test_untrained_model_drops_only_texts_without_letters(spark):
    untrained_model = LanguageModel.train(documents(spark, []))
    assert predict_languages(spark, untrained_model, ["text"]) == [("und", 0)]
    docs = documents(spark, [(1, "text"), (2, "123"), (3, None)])
    assert collect_sorted_tuples(
        filter_by_language(docs, untrained_model), "doc_id"
    ) == [(1,)]
