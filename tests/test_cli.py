import pytest

from tests.made_up import csv_lines, make_transactions, write_parquet_file
from tillwatch.cli import main
from tillwatch.plans.index import get_all_queries
from tillwatch.schema import SOURCE_COLUMNS


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_command_writes_all_tables(spark, tmp_path, capsys, file_format):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text(
        "\n".join(csv_lines(make_transactions(400, 100)))
    )
    (tmp_path / "in" / "bad.csv").write_text(
        "\n".join(csv_lines(make_transactions(5), SOURCE_COLUMNS[:-1]))
    )
    options = ["--sample-fraction", "0.5", "--format", file_format]
    assert main(["report", str(tmp_path / "in"), str(tmp_path / "out"), *options]) == 0

    def read_first_row(table: str):
        return spark.read.load(
            str(tmp_path / "out" / table), file_format, header=True
        ).first()

    expected = {
        "fraud_by_category",
        "amount_stats",
        "amount_bands",
        "fraud_by_state",
        "fraud_by_hour",
        "key_findings",
    }
    expected |= {
        "category_risk_table",
        "state_ranking",
        "amount_summary",
        "hourly_report",
    }
    expected |= {"category_series", "amount_series", "hour_series", "state_series"}
    assert expected <= {path.name for path in (tmp_path / "out").iterdir()}
    assert 150 < int(read_first_row("overview").total_records) < 250
    assert read_first_row("refused_files").source_file.endswith("bad.csv")
    assert "Key findings" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "PATH_NOT_FOUND"), (["--sample-fraction", "2"], "from 0 to 1")],
)
def test_failed_run_logs_error_and_exits_nonzero(
    spark, tmp_path, caplog, options, message
):
    assert (
        main(["report", str(tmp_path / "missing"), str(tmp_path / "out"), *options])
        == 1
    )
    assert "The report command failed" in caplog.text and message in caplog.text
    assert not (tmp_path / "out").exists()


def test_restore_command_requires_new_output_directory(spark, awkward_data, tmp_path):
    assert main(["restore", awkward_data, str(tmp_path / "exports")]) == 0
    assert len(list(tmp_path.glob("exports/file_id=*"))) == 7
    assert main(["restore", awkward_data, str(tmp_path / "exports")]) == 1


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    assert (
        main(
            [
                "query",
                "state_ranking",
                small_data,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert spark.read.csv(str(tmp_path / "state_ranking"), header=True).count() == 10


def test_trained_model_scores_stream(spark, awkward_data, tmp_path):
    write_parquet_file(tmp_path / "feed" / "first.parquet", make_transactions(4))
    stream_args = [
        "stream",
        "fraud_scoring",
        str(tmp_path / "feed"),
        str(tmp_path / "job"),
    ]
    with pytest.raises(SystemExit):
        main(stream_args)
    assert main(["train", awkward_data, str(tmp_path / "model")]) == 0
    assert main([*stream_args, "--model", str(tmp_path / "model")]) == 0
    assert spark.read.parquet(str(tmp_path / "job" / "scores")).count() == 4
