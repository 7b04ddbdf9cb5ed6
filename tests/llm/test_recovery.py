"""Test that jobs return the same rows when shuffle files are lost during execution."""

import pytest

from panelspark.llm import jobs
from tests.llm.support import collect_dicts
from tests.support.losses import losing_shuffle_files

SHUFFLING_JOBS = [
    jobs.source_mixture,
    jobs.pii_surrogates,
    jobs.language_predictions,
    jobs.simhash_groups,
    jobs.deduplicated_lines,
    jobs.packed_pieces,
    jobs.nearest_embeddings,
    jobs.class_bigram_scores,
    jobs.exact_duplicates,
    jobs.tokenizer_alignment,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_file_loss(spark, corpus_dir, job):
    baseline_rows = collect_dicts(job(spark, corpus_dir))
    with losing_shuffle_files(spark):
        recovered_rows = collect_dicts(job(spark, corpus_dir))
    for actual, expected in zip(recovered_rows, baseline_rows, strict=True):
        assert actual == {
            name: pytest.approx(x) if isinstance(x, float) else x
            for name, x in expected.items()
        }
