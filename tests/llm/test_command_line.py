import pyarrow.parquet as pq
import pytest

from panelspark.llm.__main__ import main


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"exact_duplicates", "training_sequences", "url_verdicts"} <= set(job_names)
    for name in job_names:
        main(["describe", name])
    assert "--set sequence_length=2048" in capsys.readouterr().out


@pytest.fixture
def run(spark, corpus_dir, tmp_path):
    def run_job(job: str, option: str) -> list[dict]:
        main(
            [
                "run",
                job,
                corpus_dir,
                "--output",
                str(tmp_path),
                "--show",
                "0",
                "--set",
                option,
            ]
        )
        return pq.read_table(tmp_path / job).to_pylist()

    return run_job


def test_accepts_rules_as_json(run):
    pages = run("url_verdicts", 'rules=[["block", "net", "/"]]')
    assert {
        (page["rule"], page["verdict"])
        for page in pages
        if page["host"].endswith(".net")
    } == {("net/", "block")}


def test_all_sequences_but_the_last_are_full(run):
    sequences = sorted(
        run("training_sequences", "sequence_length=500"),
        key=lambda row: row["sequence_id"],
    )
    assert {(row["tokens"], len(row["ids"])) for row in sequences[:-1]} == {(500, 2000)}


def test_mixture_spans_do_not_exceed_block_size(run):
    assert (
        max(
            span["position"] + span["length"]
            for span in run("mixture_layout", "share=0.5")
        )
        == 2048
    )


def test_recall_is_reported(run):
    [metrics] = run("neighbour_recall", "query_every=20")
    assert metrics["neighbours"] > 0 and metrics["recall"] >= 0.9
