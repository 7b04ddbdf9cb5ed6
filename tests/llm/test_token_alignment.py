import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelspark.llm import jobs
from panelspark.llm.token_alignment import align_tokenizers
from tests.llm.support import (
    documents,
    random_text,
    sha256,
    collect_tuples,
    with_clashing_columns,
)

# Synthetic fragments: assorted whitespace, special tokens, the space marker, and scripts that need byte fallback.
EDGE_CASE_FRAGMENTS = [
    *"a the ing 's 'll 12 . é 漢字 😀 \x00 \x1c \x85 \xa0 \u2003 \u3000 Á ā".split(" "),
    *"<|endoftext|> <s> </s> <unk> <0x41>".split(),
    *[" ", " ", " ", "  ", "\n", "\r\n", "\t"],
]


@cache
def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in jobs.ALIGNED_TOKENIZERS
    ]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level = Tokenizer.from_file(files()[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=files()[1])


@cache
def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    byte_level, sp_model = tokenizers()
    if not text:
        return []
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = sp_model.encode(text)
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, sp_model.id_to_piece(b))
    ]
    if (
        byte_level.decode(a.ids) != " " + text
        or b"".join(piece_bytes) != (" " + text).encode()
    ):
        return []
    a_by_end = dict(zip(accumulate(map(len, a.tokens)), a.ids))
    b_by_end = dict(zip(accumulate(map(len, piece_bytes)), b))
    groups = [([], [])]
    for end in sorted({*a_by_end, *b_by_end}):
        for token_ids, id_by_end in zip(groups[-1], (a_by_end, b_by_end)):
            token_ids += [id_by_end[end]] if end in id_by_end else []
        if end in a_by_end and end in b_by_end:
            groups.append(([], []))
    return groups[:-1]


def reference_alignment(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    groups = [plain_groups(text) for _, text in rows]
    links = [
        [pair for a, b in doc_groups for pair in product(a, b)] for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = Counter()
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    per_document = [
        (
            doc_id,
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(pairs),
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in doc_groups
            ),
        )
        for (doc_id, _), doc_groups, pairs in zip(rows, groups, links)
    ]
    return per_document, sorted(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        "  ",
        "a ",
        " a",
        "a▁b",
        "▁ a",
        "x" * 300,
        " " * 70,
        "same text",
        "same text",
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(400)
    ]
    return list(enumerate(texts + [random_text(seed, 60) for seed in range(20)]))


@pytest.mark.parametrize(
    "options",
    [{}, {"spill_records": 1, "fan_in": 2}],
    ids=["one merge", "several passes"],
)
def test_documents_and_pairs_match_reference(spark, options):
    alignment = align_tokenizers(
        documents(spark, make_edge_case_rows()), *files(), **options
    )
    per_document, pairs = reference_alignment(make_edge_case_rows())
    assert collect_tuples(alignment.documents()) == per_document
    assert collect_tuples(alignment.pairs()) == pairs


def test_job_matches_reference_on_sample_corpus(spark, corpus_dir, corpus):
    expected, _ = reference_alignment([(row["doc_id"], row["text"]) for row in corpus])
    expected_hashed = [
        (*fields, groups and sha256(groups)) for *fields, groups in expected
    ]
    assert (
        collect_tuples(jobs.tokenizer_alignment(spark, corpus_dir)) == expected_hashed
    )


def test_long_texts_spill_multiple_runs_per_task(spark):
    rows = [
        (doc_id, random_text(doc_id % 2, 2_000) * (90 if doc_id < 2 else 1))
        for doc_id in range(12)
    ]
    alignment = align_tokenizers(documents(spark, rows), *files(), spill_records=10)
    assert collect_tuples(alignment.documents()) == reference_alignment(rows)[0]


def test_counts_links_of_large_group_without_materializing_them(spark):
    text = "zn" * 50_000
    n_links = sum(len(a) * len(b) for a, b in plain_groups(text))
    actual = (
        align_tokenizers(documents(spark, [(1, text)]), *files()).documents().first()
    )
    assert n_links > 10**8 and (actual.n_links, actual.n_best, actual.count_sum) == (
        n_links,
        n_links,
        n_links,
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "one two"), (1, "one"), (1, "one"), (2, None)]
    docs = with_clashing_columns(
        documents(spark, rows), "groups", "run", "n_a", "merge"
    )
    assert (
        collect_tuples(align_tokenizers(docs, *files()).documents())
        == reference_alignment(rows)[0]
    )


def test_swapping_tokenizers_swaps_pairs(spark):
    rows = [(seed, random_text(seed, 30)) for seed in range(5)]
    swapped = align_tokenizers(documents(spark, rows), *reversed(files())).pairs()
    assert collect_tuples(swapped, "b_id", "a_id", "n_documents") == [
        pair[:3] for pair in reference_alignment(rows)[1]
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_input_without_tokens(spark, rows):
    alignment = align_tokenizers(documents(spark, rows), *files())
    assert collect_tuples(alignment.documents()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
    assert alignment.pairs().isEmpty()


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        align_tokenizers(documents(spark, []), files()[0], "ranks.txt")
