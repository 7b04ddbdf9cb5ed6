import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import jobs
from panelspark.llm.class_lm import train_class_bigrams
from panelspark.llm.vocabulary import END
from panelspark.llm.word_classes import exchange_classes
from panelspark.operators import skew
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
    words_of,
)

GRAMMAR = (
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fish"],
    ["runs", "sleeps", "eats"],
)
OPTIONS = {"classes": 4, "single_words": 11, "ending_groups": 3}


def make_sentences(count: int) -> list[tuple[int, str]]:
    rng = random.Random(1)
    return [(doc_id, " ".join(map(rng.choice, GRAMMAR))) for doc_id in range(count)]


# These words share a suffix, so only their bigram context can distinguish them.
RARE_NOUNS, RARE_VERBS = (
    [f"{stem}{i}ing" for i in range(6)] for stem in ("noun", "verb")
)
RARE_SENTENCES = [f"the {noun} eats" for noun in RARE_NOUNS] + [
    f"a dog {verb}" for verb in RARE_VERBS
]
WIDE_CORPUS = [
    *make_sentences(600),
    *enumerate([*RARE_SENTENCES * 9, random_text(1, 60)], 600),
]


def tokens_of(text: str | None) -> list[str]:
    return [*words_of(text, lower=True), END]


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus
):
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2 for doc in corpus]
    counts = Counter(
        token
        for doc, is_held_out in zip(corpus, held_out)
        if not is_held_out
        for token in tokens_of(doc["text"])
    )
    actual = collect_dicts(jobs.class_bigram_scores(spark, corpus_dir))
    total = counts.total()
    assert [row["held_out"] for row in actual] == held_out
    for row, doc in zip(actual, corpus):
        token_counts = [counts[token] for token in tokens_of(doc["text"])]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts)
        )
    assert (
        np.mean(
            [row["base_score"] < row["score"] < 0 for row in actual if row["held_out"]]
        )
        > 0.9
    )


def test_exchange_converges_to_local_optimum():
    sequence = np.random.default_rng(1).zipf(1.4, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(assignment):
        pair_counts = Counter(
            zip(assignment[np.roll(sequence, 1)], assignment[sequence])
        )
        class_counts = Counter(assignment[sequence])
        return sum(
            count * math.log(count / class_counts[left] / class_counts[right])
            for (left, right), count in pair_counts.items()
        )

    assignment = exchange_classes(bigrams, 4, tolerance=0)
    candidates = [
        np.where(np.arange(14) == unit, target, assignment)
        for unit in range(14)
        for target in range(4)
    ]
    assert max(map(log_likelihood, candidates)) == pytest.approx(
        log_likelihood(assignment), abs=1e-6
    )


def make_markov_texts(seed: int) -> list[str]:
    """Generate texts with skewed word frequencies from a Markov chain that tends to cycle through three hidden classes."""
    rng = random.Random(seed)
    state = 0
    texts = ["", "again again again"]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(40)):
            state = (state + rng.choices(range(3), [1, 8, 0])[0]) % 3
            words.append(f"w{state}-{int(rng.paretovariate(0.8))}")
        texts.append(" ".join(words))
    return texts


def test_training_converges_to_local_optimum_over_full_vocabulary(spark):
    texts = make_markov_texts(1)
    options = {"classes": 4, "single_words": 4, "ending_groups": 2, "tolerance": 0}
    model = train_class_bigrams(documents(spark, enumerate(texts)), **options)
    classes = dict(collect_tuples(model.word_classes(), "word", "word_class"))
    token_stream = sum(map(tokens_of, texts), [END])
    initial_classes = dict(
        zip(classes, model.lexicon.start.of(pa.array(list(classes))))
    )
    bigrams = Counter(pairwise(token_stream))

    def penalized_log_likelihood(assignment: dict) -> float:
        pair_counts, class_counts = Counter(), Counter()
        for (left, right), count in bigrams.items():
            pair_counts[assignment[left], assignment[right]] += count
            class_counts[assignment[left]] += count
        log_likelihood = sum(
            count * math.log(count / class_counts[left] / class_counts[right])
            for (left, right), count in pair_counts.items()
        )
        return log_likelihood - math.log(4) * sum(
            assignment[word] != initial_classes[word] for word in initial_classes
        )

    assert (
        len(model.class_masses) == 4
        and penalized_log_likelihood(classes)
        > penalized_log_likelihood(initial_classes) + 100
    )
    best = max(
        penalized_log_likelihood(classes | {word: target})
        for word in classes
        for target in range(4)
    )
    assert best == pytest.approx(penalized_log_likelihood(classes), abs=1e-3)


def test_classes_are_unchanged_when_moves_exceed_broadcast_threshold(
    spark, monkeypatch
):
    def train_word_classes() -> list[tuple]:
        model = train_class_bigrams(documents(spark, WIDE_CORPUS), **OPTIONS)
        assert not model.moves.isEmpty()
        return collect_tuples(model.word_classes(), "word", "word_class")

    broadcast_classes = train_word_classes()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert train_word_classes() == broadcast_classes


def test_model_recovers_grammar_classes_and_prefers_grammatical_order(spark):
    model = train_class_bigrams(documents(spark, make_sentences(300)), **OPTIONS)
    classes = dict(collect_tuples(model.word_classes(), "word", "word_class"))
    assert (
        all(len({classes[word] for word in words}) == 1 for words in GRAMMAR)
        and len(set(classes.values())) == 4
    )
    docs = documents(spark, enumerate(["The cat sleeps", "sleeps cat the", "qq ww zz"]))
    grammatical, reversed_order, unknown = (
        row["perplexity"] for row in collect_dicts(model.score(docs))
    )
    assert grammatical < 3 and grammatical * 100 < min(reversed_order, unknown)


@pytest.fixture(scope="module", params=[0, 1000], ids="tasks_hold_{}_words".format)
def wide_model(request, spark):
    """Train a model on ``WIDE_CORPUS`` with Arrow batches small enough to split a word's rows across batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return train_class_bigrams(
        documents(session, WIDE_CORPUS), frequent_words=request.param, **OPTIONS
    )


def test_rare_words_are_assigned_to_correct_class(wide_model):
    classes = dict(collect_tuples(wide_model.word_classes(), "word", "word_class"))
    assert (
        {classes[word] for word in RARE_NOUNS} == {classes["cat"]} != {classes["runs"]}
    )
    assert {classes[word] for word in RARE_VERBS} == {classes["runs"]}
    assert {
        count
        for (count,) in collect_tuples(
            wide_model.moves.where("word LIKE '%ing'"), "count"
        )
    } == {9}


def test_scores_match_normalized_reference_distribution(wide_model):
    initial_classes = wide_model.lexicon.start
    known_classes = dict(
        collect_tuples(wide_model.word_classes(), "word", "word_class")
    )
    oov_words = [f"new{i}" for i in range(40)]
    oov_representatives = list(
        dict(zip(initial_classes.units.of(pa.array(oov_words)), oov_words)).values()
    )

    def get_class(token):
        return (
            known_classes[token]
            if token in known_classes
            else initial_classes.of(pa.array([token]))[0]
        )

    token_stream = [token for _, text in WIDE_CORPUS for token in tokens_of(text)]
    counts = Counter(token_stream)
    pair_counts = Counter(pairwise(map(get_class, [END, *token_stream])))
    class_masses = Counter()
    for token in (*counts, *oov_representatives):
        class_masses[get_class(token)] += counts[token] + 0.5

    def probability(previous, token):
        previous_class = get_class(previous)
        token_class = get_class(token)
        successor_counts = [
            count for (left, _), count in pair_counts.items() if left == previous_class
        ]
        transition = (
            pair_counts[previous_class, token_class]
            + len(successor_counts) * class_masses[token_class] / class_masses.total()
        ) / (sum(successor_counts) + len(successor_counts))
        return transition * (counts[token] + 0.5) / class_masses[token_class]

    assert sum(
        probability("cat", token) for token in (*counts, *oov_representatives)
    ) == pytest.approx(1)
    texts = [
        f"a dog new7 {random_text(1, 20)} {random_text(2, 20)}",
        "the cat",
        " ".join([*RARE_NOUNS, "new1", *RARE_VERBS]),
    ]
    scores = collect_dicts(
        wide_model.score(documents(wide_model.moves.sparkSession, enumerate(texts * 3)))
    )
    for row, tokens in zip(scores, map(tokens_of, texts * 3), strict=True):
        assert row["score"] == pytest.approx(
            sum(map(math.log10, map(probability, [END, *tokens], tokens)))
        )
        assert row["n_known"] == sum(token in counts for token in tokens)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, " \v\n"),
        *[(4, " É\xa0x  y ")] * 2,
        (5, random_text(1, 200_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "word")
    model = train_class_bigrams(docs, **OPTIONS)
    actual = collect_dicts(model.score(docs))
    assert (
        [row["n_tokens"] for row in actual]
        == [row["n_known"] for row in actual]
        == [2, 1, 1, 1, 3, 3, 200_001]
    )
    assert model.tokens == 200_012 and all(
        -math.inf < row["score"] < 0 for row in actual
    )
    assert model.score(documents(spark, [])).count() == 0

    [empty_model_row] = collect_dicts(
        train_class_bigrams(documents(spark, [])).score(documents(spark, [(1, "a b")]))
    )
    assert (empty_model_row["n_known"], empty_model_row["base_score"]) == (
        0,
        0,
    ) and -math.inf < empty_model_row["score"] < 0
