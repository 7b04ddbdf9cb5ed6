import re
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import jobs, language_id
from panelspark.llm.language_id import hash_subwords, train_language_identifier
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)

# Two synthetic languages that share some syllables.
SYLLABLES = {"ka": "ka lo mi ren tu sa", "zu": "zu bor gwe ren tu ash"}
LABELLED_DOCS = [
    (n, random_text(n, 1 + n % 40, SYLLABLES[lang]), lang)
    for n in range(400)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (1, None, "ka"),
        (2, "", "zu"),
        (3, "12 34", "digits"),
        (4, "no label", None),
    ]
    return train_language_identifier(
        documents(spark, LABELLED_DOCS + unusable_rows, "lang"), steps=4000
    )


def test_job_is_accurate_and_calibrated_on_held_out_documents(
    spark, corpus_dir, corpus
):
    predictions = collect_dicts(jobs.language_predictions(spark, corpus_dir))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 for doc in corpus
    ]
    held_out = [
        (row, doc)
        for row, doc in zip(predictions, corpus)
        if row["held_out"] and doc["text"] and doc["lang"]
    ]
    accuracy = np.mean([row["lang_pred"] == doc["lang"] for row, doc in held_out])
    assert accuracy >= 0.98 and np.mean(
        [row["score"] for row, _ in held_out]
    ) == pytest.approx(accuracy, abs=0.03)
    assert np.mean([row["rejected"] for row, _ in held_out]) <= 0.02 and all(
        0 <= row["score"] <= 1 for row in predictions
    )


def test_subwords_respect_word_boundaries_and_are_independent_of_chunk_size(
    monkeypatch,
):
    def get_buckets(text):
        return sorted(np.concatenate(list(hash_subwords(text.encode()))))

    # The 8 subwords of "ab": a, b, <a, ab, b>, <ab, ab> and <ab>
    assert len(get_buckets("ab")) == 8 and get_buckets("AB, 12 çd!") == sorted(
        get_buckets("ab") + get_buckets("çd")
    )
    unchunked_buckets = get_buckets(random_text(1, 50))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert get_buckets(random_text(1, 50)) == unchunked_buckets


def test_chunked_counting_matches_unchunked_evidence(model, monkeypatch):
    texts = pa.array(
        [
            random_text(1, 300, SYLLABLES["ka"]),
            random_text(2, 300, "zu bor при"),
            "1234 " * 40,
        ],
        pa.binary(),
    )
    unchunked_evidence = model.classifier.evidence(texts)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 50)
    for actual, expected in zip(model.classifier.evidence(texts), unchunked_evidence):
        assert actual == pytest.approx(expected, rel=1e-3)


def test_rejects_unknown_scripts_and_ambiguous_texts(spark, model):
    texts = [
        random_text(900, 30, SYLLABLES["zu"]),
        random_text(901, 30, "при вет мир до ма"),
        "ren tu turen",
    ]
    confident, unknown_script, ambiguous = collect_dicts(
        model.predict(documents(spark, enumerate(texts)), min_score=0.9)
    )
    assert (confident["lang_pred"], confident["rejected"]) == ("zu", False)
    assert (
        unknown_script["rejected"]
        and unknown_script["familiarity"] < model.classifier.min_familiarity
    )
    assert (
        ambiguous["rejected"]
        and ambiguous["familiarity"] == 1
        and ambiguous["lang_pred"] in SYLLABLES
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{random_text(1, 20_000, SYLLABLES['ka'])} {random_text(2, 80_000, SYLLABLES['zu'])}"
    rows = [
        (None, "kalo misa"),
        (1, None),
        (2, ""),
        (3, "12 ½ _ 😀"),
        (4, long_text),
        (5, "zubor"),
        (5, "zubor"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score")
    predictions = collect_dicts(model.predict(docs))
    assert [row["lang_pred"] for row in predictions] == [
        "ka",
        "und",
        "und",
        "und",
        "zu",
        "zu",
        "zu",
    ]
    assert [
        (row["score"], row["rejected"], row["verdict"]) for row in predictions[1:4]
    ] == [(0, True, "mine")] * 3
    assert collect_tuples(model.accepted(docs), "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (None, 4, 5, 5)
    ]
    assert model.predict(documents(spark, [])).count() == 0


def test_training_ignores_row_order_and_keeps_rare_languages(spark):
    rows = [*LABELLED_DOCS, (999, "при вет мир", "rare")]
    first, second = (
        train_language_identifier(
            documents(spark, ordered_rows, "lang"), sample_passages=150, steps=500
        ).classifier
        for ordered_rows in (rows, rows[::-1])
    )
    assert first.languages == ("ka", "rare", "zu") and np.array_equal(
        first.embeddings, second.embeddings
    )


def test_rejects_unknown_language_with_twelve_training_documents_per_language(spark):
    rows = [
        (n, random_text(n, 30, SYLLABLES[lang]), lang)
        for n in range(12)
        for lang in SYLLABLES
    ]
    small_model = train_language_identifier(documents(spark, rows, "lang"), steps=1000)
    assert (
        small_model.classifier.calibrated_on == 24
        and small_model.classifier.min_familiarity > 0.3
    )
    texts = [
        random_text(99, 30, SYLLABLES["ka"]),
        random_text(99, 30, "py chy dif jiq ka"),
    ]
    assert collect_tuples(
        small_model.accepted(documents(spark, enumerate(texts))), "doc_id"
    ) == [(0,)]


def reference_logits(
    text: str, embeddings: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    buckets = []
    for word in re.findall("[a-z]+", text.lower()):
        padded = f"\0{word}\0"
        ngrams = [
            padded[start : start + n]
            for n in range(2, 5)
            for start in range(len(padded) - n + 1)
        ]
        hashes = [
            reduce(lambda acc, x: (acc ^ ord(x)) * 0x9E3779B1 % 2**32, ngram, 1)
            for ngram in (*word, *ngrams)
        ]
        buckets += [value >> 16 for value in hashes]
    return np.float64(embeddings[buckets]).mean(axis=0) @ weights


def test_logits_match_reference_forward_pass(model):
    texts = ["Kalo, a misa!", random_text(5, 200, SYLLABLES["zu"])]
    classifier = model.classifier
    expected = [
        reference_logits(text, classifier.embeddings, classifier.weights)
        for text in texts
    ]
    np.testing.assert_allclose(
        classifier.evidence(pa.array(texts, pa.binary()))[0], expected, rtol=1e-4
    )


def test_sgd_step_matches_numerical_gradient():
    """One-step and two-step runs share their first step, so they differ by one step at half the learning rate."""
    text, learning_rate = "kalo misa kalo", 2.0
    before, after = (
        language_id._descend(
            [(lang, text.encode()) for lang in "ab"], steps, learning_rate, 0
        )
        for steps in (1, 2)
    )
    label = (
        reference_logits(text, after.embeddings - before.embeddings, before.weights)
    ).argmax()

    def loss(embeddings: np.ndarray, weights: np.ndarray) -> float:
        logits = reference_logits(text, embeddings, weights)
        return np.logaddexp.reduce(logits) - logits[label]

    initial_params = {
        "embeddings": np.float64(before.embeddings),
        "weights": np.float64(before.weights),
    }
    for name, values in initial_params.items():
        direction = np.random.default_rng(0).standard_normal(values.shape)
        loss_plus, loss_minus = (
            loss(**initial_params | {name: values + epsilon * direction})
            for epsilon in (1e-6, -1e-6)
        )
        assert ((getattr(after, name) - values) * direction).sum() == pytest.approx(
            learning_rate / 2 * (loss_minus - loss_plus) / 2e-6, 1e-3
        )


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = train_language_identifier(documents(spark, [], "lang")).predict(
        documents(spark, [(1, "words")])
    )
    assert collect_tuples(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]
