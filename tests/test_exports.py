import gzip
import logging
import random
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import csv_lines, frame, make_transaction, make_transactions
from tillwatch import settings
from tillwatch.jobs import intake
from tillwatch.operators.cleaning import clean
from tillwatch.schema import SOURCE_COLUMNS
from tillwatch.sources import catalog
from tillwatch.sources.archive import ExportArchive
from tillwatch.sources.exports import read_exports


def make_archive(spark, lines: list[str]) -> ExportArchive:
    rows = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    return ExportArchive(frame(spark, rows[::-1], "export_lines"))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, caplog, either_plan):
    input_dir = tmp_path / "in box"
    (input_dir / "older").mkdir(parents=True)
    reversed_columns = [name.upper() for name in reversed(SOURCE_COLUMNS)]
    (input_dir / "usual.csv").write_text(
        "\n".join(csv_lines([make_transaction(amt=1.0, job='Clerk, "senior" \\')]))
    )
    (input_dir / "older" / "windows.csv").write_text(
        "\r\n".join(csv_lines([make_transaction(amt=2.0)], reversed_columns)),
        "utf-8-sig",
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(
            "\n".join(csv_lines([make_transaction(amt=3.0, is_fraud=1)])).encode()
        )
    )
    (input_dir / "unlabelled.csv").write_text(
        "\n".join(csv_lines([make_transaction()], SOURCE_COLUMNS[:-1]))
    )
    (input_dir / "nothing.csv").touch()

    with caplog.at_level(logging.INFO, "tillwatch"):
        loaded_df = intake.load_exports(spark, str(input_dir), str(tmp_path / "out"))

    jobs = sorted(loaded_df.select("amount", "job").collect())
    assert jobs == [(1.0, 'Clerk, "senior" \\'), (2.0, "Tester"), (3.0, "Tester")]
    assert "unlabelled.csv: missing columns ['is_fraud']" in caplog.text
    assert f"1 file(s) have the columns {reversed_columns}" in caplog.text
    assert "Kept 3 rows, of which 1 are frauds (33.33%)" in caplog.text


def test_header_applies_to_all_partitions_of_a_file(spark, tmp_path):
    row_counts = (2000, 6000, 7000)
    for offset, row_count in enumerate(row_counts):
        rows = (make_transaction(amt=float(n)) for n in range(1, row_count + 1))
        (tmp_path / f"{offset}.csv").write_text(
            "\n".join(
                csv_lines(rows, SOURCE_COLUMNS[offset:] + SOURCE_COLUMNS[:offset])
            )
        )
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        raw_df, _ = read_exports(spark, str(tmp_path))
        amounts = sorted(row.amount for row in clean(raw_df).collect())
    assert amounts == sorted(
        n + 1 for row_count in row_counts for n in range(row_count)
    )


def test_header_detection_avoids_full_scan_of_large_file(spark, tmp_path):
    # The file is deliberately truncated, so a full scan would fail.
    text = "\n".join(
        csv_lines(
            make_transaction(job=random.Random(n).randbytes(100).hex())
            for n in range(10_000)
        )
    )
    (tmp_path / "cut.csv.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=1)[:-1000]
    )
    _, layouts = read_exports(spark, str(tmp_path))
    assert layouts.files.first().columns == list(SOURCE_COLUMNS)


def test_multipart_export_is_reported_once(spark, tmp_path, caplog):
    unlabelled_archive = make_archive(
        spark, csv_lines(make_transactions(30), SOURCE_COLUMNS[:-1])
    )
    with caplog.at_level(logging.INFO, "tillwatch"):
        intake.load_exports(
            spark,
            unlabelled_archive.restore(str(tmp_path / "files"), 10),
            str(tmp_path / "out"),
        )
    assert (
        caplog.text.count("Refused")
        == spark.read.parquet(str(tmp_path / "out" / "files")).count()
        == 1
    )


def test_load_supports_sampling_and_restored_files_are_cleaned_up(spark, tmp_path):
    with make_archive(
        spark, csv_lines(make_transactions(1000))
    ).restored() as exports_dir:
        loaded_df = intake.load_exports(
            spark, exports_dir, str(tmp_path), sample_fraction=0.2
        )
    assert 150 < loaded_df.count() < 250 and not Path(exports_dir).exists()


def test_restored_parts_start_with_header_and_preserve_line_order(spark, tmp_path):
    header, *lines = csv_lines(
        make_transaction(amt=float(n), city=f" São {n} ") for n in range(50)
    )
    make_archive(spark, [header, *lines]).restore(
        str(tmp_path / "files"), lines_per_part=10
    )
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(tmp_path.glob("files/file_id=1/*/part-*"))
    ]
    assert len(parts) == 6 and all(part[0] == header for part in parts)
    assert [line for part in parts for line in part[1:]] == lines


def test_load_tolerates_malformed_lines_and_matches_audit_count(spark, tmp_path):
    # These lines are deliberately malformed.
    header, valid_line = csv_lines([make_transaction()])
    malformed_lines = [
        '"',
        valid_line.replace("Town", 'To"wn'),
        valid_line.replace("Town", '"Town'),
        valid_line.replace("Town", '"To"wn'),
        "\0",
    ]
    archive = make_archive(
        spark,
        [
            header,
            *malformed_lines,
            valid_line + "," * 30_000,
            "#" + valid_line,
            valid_line,
        ],
    )
    loaded_df = intake.load_exports(
        spark, archive.restore(str(tmp_path / "files")), str(tmp_path / "out")
    )
    assert loaded_df.count() >= 3
    assert (
        intake.audit_exports(archive, str(tmp_path / "audit")).first().clean_rows
        == loaded_df.count()
    )


def test_audit_reports_missing_columns_and_writes_ragged_lines(
    spark, awkward_data, tmp_path
):
    audit_df = intake.audit_exports(
        catalog.read_export_archive(spark, awkward_data), str(tmp_path)
    )
    files = {row.file_id: row for row in audit_df.collect()}
    assert (files[3].missing, files[4].repeated, files[7].missing) == (
        ["is_fraud"],
        ["amt"],
        list(SOURCE_COLUMNS),
    )
    ragged_df = spark.read.parquet(str(tmp_path / "ragged_lines"))
    assert sorted(
        ragged_df.filter("file_id = 1").select("line_no", "fields").collect()
    ) == [(503, 1), (506, 17), (507, 14)]
    assert ragged_df.count() == sum(
        row.short_lines + row.long_lines for row in files.values()
    )


def test_quarantine_preserves_full_rows_and_logs_rejection_reasons(
    spark, tmp_path, caplog
):
    invalid_row = make_transaction(state=None)
    with caplog.at_level(logging.INFO, "tillwatch"):
        rejected_df = intake.quarantine_rejected(
            frame(spark, [invalid_row, invalid_row, *make_transactions(3)]),
            str(tmp_path),
        )
    assert_same_rows(
        rejected_df.collect(), [(*invalid_row.values(), "missing_state")] * 2
    )
    assert (
        "Of 5 rows, 3 are clean and 2 rejected" in caplog.text
        and "'missing_state': 2" in caplog.text
    )


def test_quarantine_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(intake, "clean", lambda raw_df: clean(raw_df).limit(1))
    with pytest.raises(intake.ReconciliationError):
        intake.quarantine_rejected(frame(spark, make_transactions(3)), str(tmp_path))
