import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from panelspark.llm import jobs
from panelspark.llm.fingerprints import (
    MAX_CHILDREN,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    extract_phrases,
)
from tests.llm.support import (
    documents,
    random_text,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)

UINT64_MASK = (1 << 64) - 1


def mix64(value: int) -> int:
    value = value + 0x9E3779B97F4A7C15 & UINT64_MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def factor(position: int) -> int:
    return mix64(position + (1 << 32)) | 1


def reference_coin_tossing(labels: list[int]) -> list[int]:
    bits = [0] + [
        next(bit for bit in range(64) if (a ^ b) >> bit & 1)
        for a, b in zip(labels, labels[1:])
    ]
    return [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]


def reference_phrases(text: str | None) -> list[tuple[int, int]]:
    """Compute the hash and length of each phrase, one symbol at a time. The last entry covers the whole text."""
    level, phrases = [(mix64(ord(character)), 1) for character in text or ""], []
    while level:
        runs = [(*phrase, len(list(group))) for phrase, group in groupby(level)]
        phrases += level
        level = [
            (
                mix64(phrase_hash + n * factor(MAX_CHILDREN)) if n > 1 else phrase_hash,
                length * n,
            )
            for phrase_hash, length, n in runs
        ]
        phrases += level
        if len(level) == 1:
            break
        labels = reference_coin_tossing(
            reference_coin_tossing(
                reference_coin_tossing(
                    reference_coin_tossing([phrase_hash for phrase_hash, _ in level])
                )
            )
        )
        boundaries = [
            0,
            *[
                i
                for i in range(2, len(level) - 1)
                if labels[i - 1] < labels[i] > labels[i + 1]
            ],
            len(level),
        ]
        blocks = [level[start:stop] for start, stop in zip(boundaries, boundaries[1:])]
        assert max(labels) < 6 and all(
            2 <= len(block) <= MAX_CHILDREN for block in blocks
        )
        level = [
            (
                mix64(
                    sum(
                        phrase_hash * factor(position)
                        for position, (phrase_hash, _) in enumerate(block)
                    )
                ),
                sum(n for _, n in block),
            )
            for block in blocks
        ]
    return phrases


def plain_fingerprint(text: str | None) -> str:
    phrases = reference_phrases(text)
    signatures = sorted(
        {
            max(4 - length.bit_length(), 0) << 30 | phrase_hash >> 34
            for phrase_hash, length in phrases
        }
    )
    return f"{phrases[-1][0] if phrases else 0:016x}:" + ".".join(
        f"{signature:08x}" for signature in signatures[:64]
    )


def compute_similarities(spark, pairs: list[tuple], size: int = 64) -> list[float]:
    docs = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], "other"
    )
    fingerprints_df = docs.select(
        "doc_id",
        *[fingerprint(F.col(name), size).alias(name) for name in ("text", "other")],
    )
    return [
        similarity
        for _, similarity in collect_tuples(
            fingerprints_df.select(
                "doc_id", estimate_similarity(F.col("text"), F.col("other"))
            )
        )
    ]


def test_edge_case_texts_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a",
        "a",
        "aa",
        "ab",
        "ba",
        "\x00",
        "😀é漢" * 40,
        "a" * 999,
        "ab" * 500 + "a",
        random_text(1, 900),
    ]
    texts += ["".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(200)]
    actual = [
        value
        for *_, value in collect_tuples(
            fingerprint_documents(documents(spark, enumerate(texts)))
        )
    ]
    assert actual == list(map(plain_fingerprint, texts))
    assert len({value[:16] for value in actual}) == len({text or "" for text in texts})


def test_job_fingerprints_map_one_to_one_to_distinct_texts(spark, corpus_dir, corpus):
    fingerprints_by_id = dict(
        collect_tuples(jobs.document_fingerprints(spark, corpus_dir))
    )
    pairs = {(row["text"] or "", fingerprints_by_id[row["doc_id"]]) for row in corpus}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert all(
        fingerprints_by_id[row["doc_id"]] == plain_fingerprint(row["text"])
        for row in corpus[::25]
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage = random_text(7, 1500)
    prefixes = [random_text(seed, 40)[:seed] for seed in range(30)]
    texts = [
        prefix + passage + random_text(100 + seed, seed)
        for seed, prefix in enumerate(prefixes)
    ]
    interior_phrases = [set() for _ in texts]
    text_by_hash = {}
    for doc_id, level, start, length, phrase_hash in collect_tuples(
        extract_phrases(documents(spark, enumerate(texts)), min_length=2)
    ):
        assert (
            text_by_hash.setdefault(phrase_hash, texts[doc_id][start : start + length])
            == texts[doc_id][start : start + length]
        )
        margin = 8 * 3**level
        start = start - len(prefixes[doc_id])
        if margin <= start and start + length <= len(passage) - margin:
            interior_phrases[doc_id].add((level, start, length, phrase_hash))
    assert all(phrases == interior_phrases[0] for phrases in interior_phrases)
    assert {level for level, *_ in interior_phrases[0]} >= {1, 2, 3, 4, 5}


def test_each_level_covers_text_without_gaps_or_overlaps(spark):
    text = "".join(map(chr, range(0x4E00, 0x5600)))
    phrases = collect_tuples(
        extract_phrases(documents(spark, [(1, text)]), min_length=1),
        "level",
        "start",
        "length",
    )
    for _, spans in groupby(phrases, key=lambda span: span[0]):
        _, starts, lengths = zip(*spans)
        assert [*starts, len(text)] == [0, *accumulate(lengths)]
    assert phrases[-1][1:] == (0, len(text))


def test_similarity_reflects_overlap_regardless_of_position(spark):
    text, other_text = (
        " ".join(map(str, random.Random(seed).sample(range(10**6), 3000)))
        for seed in (1, 2)
    )
    midpoint = len(text) // 2
    pairs = [
        (text, text),
        (text, "x" + text),
        (text, text[midpoint:] + text[:midpoint]),
        (text, other_text[:midpoint] + text[:midpoint]),
    ]
    identical, shifted, rotated, half_overlap, unrelated = compute_similarities(
        spark, [*pairs, (text, other_text)], size=512
    )
    assert identical == 1 and shifted > 0.97 and rotated > 0.95 and unrelated < 0.01
    assert half_overlap == pytest.approx(1 / 3, abs=0.07)


def test_similarity_of_empty_and_short_texts(spark):
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "b"),
        ("good day", "good dog"),
        ("good dog", "good day"),
    ]
    both_empty, one_empty, different, similar, swapped = compute_similarities(
        spark, pairs
    )
    assert (both_empty, one_empty, different) == (
        1,
        0,
        0,
    ) and 0 < similar == swapped < 1
    assert (
        spark.range(1)
        .select(estimate_similarity(F.lit(None).cast("string"), F.lit("0:1")))
        .first()[0]
        is None
    )


def test_last_character_of_long_text_affects_fingerprint(spark):
    text = random_text(2, 300_000)
    fingerprints = collect_tuples(
        fingerprint_documents(documents(spark, [(1, text + "a"), (2, text + "b")])),
        "fingerprint",
    )
    assert fingerprints[0][0][:16] != fingerprints[1][0][:16]


def test_handles_null_ids_duplicate_rows_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "ab"), (1, "ab"), (1, "ab"), (2, None)]), "fingerprint"
    )
    rows = collect_dicts(fingerprint_documents(docs))
    assert [row["fingerprint"] for row in rows] == list(
        map(plain_fingerprint, ["ab", "ab", "ab", ""])
    )
    assert {row["a.b"] for row in rows} == {"mine"}
    assert collect_tuples(extract_phrases(docs, min_length=2), "doc_id", "length") == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]
    assert (
        fingerprint_documents(documents(spark, [])).collect()
        == extract_phrases(documents(spark, [])).collect()
        == []
    )
