from types import SimpleNamespace

import pandas as pd
import pytest

from panelspark.__main__ import main
from panelspark.catalog import get_all_jobs
from panelspark.runtime import computed_once, scratch_folder
from panelspark.sources.outputs import OutputFolder
from panelspark.sources.releases import Releases


def test_list_and_describe_cover_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_all_jobs()
    )
    for name in get_all_jobs():
        main(["describe", name])
    assert "--set steps=6" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_run_passes_options_and_writes_output(sample_dir, tmp_path, capsys):
    main(
        [
            "run",
            "first_rows",
            str(sample_dir),
            "--output",
            str(tmp_path),
            "--set",
            "count=2",
        ]
    )
    assert set(pd.read_parquet(tmp_path / "first_rows").position) == {1, 2}
    assert "position" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["run", "nothing", "data"], ["run", "first_rows", "data", "--set", "rows=2"]],
)
def test_run_rejects_unknown_jobs_and_options(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    assert (
        scratch_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_cluster_session({}))


def test_computed_once_persists_on_cluster_without_checkpoint_dir():
    assert (
        computed_once(
            SimpleNamespace(
                sparkSession=fake_cluster_session({}), persist=lambda: "cached"
            )
        )
        == "cached"
    )


def test_read_shows_committed_tables_and_releases(spark, tmp_path, capsys):
    OutputFolder(spark, str(tmp_path)).write("numbers", spark.range(111, 112))
    for release in (2023, 2024):
        Releases(spark, str(tmp_path)).publish(
            release, numbers=spark.range(release, release + 1)
        )
    for options, expected in (
        ([], "111"),
        (["--release", "2023"], "2023"),
        (["--release", "current"], "2024"),
    ):
        main(["read", str(tmp_path), "numbers", *options])
        assert expected in capsys.readouterr().out


def test_rollback_reverts_last_write(spark, tmp_path, capsys):
    for row_count in (1, 2):
        OutputFolder(spark, str(tmp_path)).write("numbers", spark.range(row_count))
    main(["roll-back", str(tmp_path)])
    assert capsys.readouterr().out == "Restored numbers\n"
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 1
