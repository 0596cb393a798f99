import pytest

from railtide.cli import build_parser, run
from railtide.plans.catalog import JOBS


def parse_cli_options(*argv):
    return vars(build_parser().parse_args(argv))


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert "data_dir" in capsys.readouterr().out


def test_run_prints_or_saves_result(spark, small_data, output_dir, capsys):
    argv = ["day_summary", small_data, "--start", "2017-02-14", "--end", "2017-02-15"]
    run(spark, build_parser().parse_args(argv))
    assert "2017-02-14" in capsys.readouterr().out
    run(spark, build_parser().parse_args([*argv, "--save", output_dir]))
    assert spark.read.parquet(output_dir).count() == 2
