"""Tests for capture file ingestion. All captures are synthetic, including the corrupted values."""

import re
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from tapwarden.plans import ingestion
from tapwarden.plans.audit import AUDIT_REPORTS, audit_captures
from tapwarden.plans.ingestion import (
    ingest_captures,
    land_raw_flows,
    merge_ingested,
    read_ingested,
)
from tapwarden.sources import files, task_files
from tapwarden.sources.landing import restore_files
from tapwarden.sources.tables import local_table, read_table
from tests.helpers import collect_sorted_rows, read_pandas_table

HEADER = "Dst Port,Flow Pkts/s,Label"


def write_capture_files(landing: Path, **captures: list[str]) -> str:
    landing.mkdir()
    for stem, lines in captures.items():
        (landing / f"{stem}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(landing)


def read_ingested_flows(spark, output_dir: str) -> list[tuple]:
    return collect_sorted_rows(
        read_ingested(spark, output_dir).select("file_stem", "dst_port", "flow_pkts_s")
    )


def test_each_file_is_imputed_using_its_own_header_and_medians(spark, tmp_path, folder):
    landing = write_capture_files(
        tmp_path / "landing",
        a=[
            HEADER,
            "1,inf,Bot",
            "2,,Bot",
            HEADER,
            "",
            "3,NaN,Bot",
            "4,x,Bot,surplus",
            "n/a,,Bot",
        ],
        b=["Label,Flow ID,Dst Port", " Bot ,7,9", "Bot", ",1,1"],
    )
    report_df = ingest_captures(spark, landing, folder)
    assert collect_sorted_rows(report_df) == [
        ("a", 3, 6, 1, 5, 6),
        ("b", 3, 3, 0, 2, 2),
    ]
    assert read_ingested_flows(spark, folder) == [
        *[("a", port, 0) for port in (1, 2, 2, 3, 4)],
        *[("b", 9, None)] * 2,
    ]
    assert list(pd.read_parquet(f"{folder}/file_stem=b")["extra_flow_id"]) == [7, 7]


def test_reingestion_overwrites_only_partitions_of_redelivered_files(
    spark, tmp_path, folder
):
    initial_captures = {
        stem: [HEADER, "1,1,Bot"] for stem in ("grown", "emptied", "untouched")
    }
    ingest_captures(
        spark, write_capture_files(tmp_path / "first", **initial_captures), folder
    )
    untouched_files = sorted(Path(folder, "file_stem=untouched").iterdir())

    redelivery_dir = write_capture_files(
        tmp_path / "second", grown=[HEADER, "1,1,Bot", "2,2,Bot"], emptied=[HEADER]
    )
    for _ in range(2):
        ingest_captures(spark, redelivery_dir, folder)
        assert read_ingested_flows(spark, folder) == [
            ("grown", 1, 1),
            ("grown", 2, 2),
            ("untouched", 1, 1),
        ]
    assert sorted(Path(folder, "file_stem=untouched").iterdir()) == untouched_files


def test_large_capture_is_read_by_multiple_tasks(spark, tmp_path, folder):
    lines = [HEADER, *(f"{port},1,Bot" for port in range(3000)), HEADER]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8192)
    raw_pdf = land_raw_flows(
        session, write_capture_files(tmp_path / "landing", big=lines), folder
    ).toPandas()
    assert len(list(Path(folder).glob("*.parquet"))) >= 4
    assert sorted(raw_pdf["dst_port"]) == sorted(
        line.split(",")[0] for line in lines[1:]
    )
    assert raw_pdf["flow_id"].is_unique


@pytest.mark.parametrize("stem", ["mon", "_mon 10:00"])
def test_flow_ids_are_independent_of_other_files_and_partitioning(
    spark, tmp_path, folder, stem
):
    capture = {stem: [HEADER, *(f"{port},1,Bot" for port in range(2000))]}
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 8192)
    ingest_captures(
        spark,
        write_capture_files(tmp_path / "alone", **capture),
        f"{folder}/a",
        fill=False,
    )
    multi_file_dir = write_capture_files(
        tmp_path / "both", added=[HEADER, "-1,1,Bot"], **capture
    )
    raw_df = land_raw_flows(
        small_partition_session, multi_file_dir, f"{folder}/b"
    ).where("dst_port >= 0")
    ingested_df = read_ingested(spark, f"{folder}/a").select("flow_id", "dst_port")
    assert collect_sorted_rows(
        raw_df.selectExpr("flow_id", "double(dst_port)")
    ) == collect_sorted_rows(ingested_df)


def test_each_layout_scan_uses_partition_pruning(
    spark, tmp_path, folder, monkeypatch, capsys
):
    monkeypatch.setattr(
        ingestion, "replace_partitions", lambda df, *_: df.explain("formatted")
    )
    landing = write_capture_files(
        tmp_path / "landing", a=[HEADER, "1,1,Bot"], b=["Label", "Bot"]
    )
    ingest_captures(spark, landing, folder, fill=False)
    assert (
        len(re.findall(r"PartitionFilters: .*layout#\w+ = ", capsys.readouterr().out))
        == 2
    )


def test_folder_audit_reports_match_archived_line_reports(spark, odd_dir, folder):
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 8192)
    lines_df = read_table(spark, odd_dir, "capture_lines")
    audit_captures(
        small_partition_session, restore_files(lines_df, f"{folder}/landing"), folder
    )
    for name, build_report in AUDIT_REPORTS.items():
        assert collect_sorted_rows(
            spark.read.parquet(f"{folder}/{name}")
        ) == collect_sorted_rows(build_report(lines_df))


def test_restore_raises_on_file_size_mismatch(spark, odd_dir, folder, monkeypatch):
    monkeypatch.setattr(files, "size_of", lambda *_: 1)
    with pytest.raises(OSError, match="is the folder shared"):
        restore_files(read_table(spark, odd_dir, "capture_lines"), folder)


def test_strips_crlf_line_endings_and_byte_order_mark(spark, tmp_path, folder):
    landing = write_capture_files(
        tmp_path / "landing", a=[f"\ufeff{HEADER}\r", "80,2,Bot\r"]
    )
    raw_df = land_raw_flows(spark, landing, folder)
    assert collect_sorted_rows(raw_df.select("source_file", "dst_port", "label")) == [
        ("a.csv", "80", "Bot")
    ]


def test_merge_is_empty_for_empty_landing_folder(spark, tmp_path, folder):
    report_df = ingest_captures(
        spark, write_capture_files(tmp_path / "landing"), f"{folder}/by_file"
    )
    assert merge_ingested(report_df, f"{folder}/by_file", f"{folder}/merged").isEmpty()


def test_merge_raises_on_row_count_mismatch(spark, folder):
    report_df = local_table(
        spark, [("gone", 3)], "file_stem string, rows_written bigint"
    )
    with pytest.raises(RuntimeError, match="merged 0 rows"):
        merge_ingested(report_df, f"{folder}/by_file", f"{folder}/merged")


def assert_restored(folder: str, data_dir: str) -> None:
    lines_pdf = read_pandas_table(data_dir, "capture_lines", "line_id").sort_values(
        "line_no"
    )
    assert {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    } == {
        Path(folder, path): "".join(f"{line}\n" for line in lines).encode()
        for path, lines in lines_pdf.groupby("file_path")["line_text"]
    }


@pytest.mark.parametrize("is_mounted", [True, False])
def test_archived_lines_are_restored_byte_for_byte(
    spark, odd_dir, folder, monkeypatch, is_mounted
):
    monkeypatch.setattr(task_files, "takes_writes_at_offsets", lambda _: is_mounted)
    restore_files(read_table(spark, odd_dir, "capture_lines"), folder, block_lines=4)
    assert_restored(folder, odd_dir)


def test_restore_writes_part_files_when_filesystem_supports_concat(
    spark, odd_dir, folder, monkeypatch
):
    # Hadoop's RawLocalFileSystem (no checksums) supports concat, like the HDFS client.
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    concat_spy = Mock(wraps=files.join_own)
    raw_local_fs = hadoop_fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).getRawFileSystem()
    monkeypatch.setattr(
        files, "_locate", lambda _, path: (raw_local_fs, hadoop_fs.Path(path))
    )
    monkeypatch.setattr(files, "join_own", concat_spy)
    monkeypatch.setattr(task_files, "takes_writes_at_offsets", lambda _: False)
    lines_df = read_table(spark, odd_dir, "capture_lines")
    restore_files(lines_df, folder, block_lines=2, part_bytes=500)
    assert_restored(folder, odd_dir)
    assert max(len(call.args[2]) for call in concat_spy.call_args_list) > 2


@pytest.mark.parametrize("path", ["../out.csv", "/tmp/out.csv", "a/../../out.csv"])
def test_restore_rejects_path_traversal(spark, folder, path):
    lines_df = local_table(
        spark, [(path, 1, "x")], "file_path string, line_no long, line_text string"
    )
    with pytest.raises(SparkRuntimeException, match="leaves the folder"):
        restore_files(lines_df, folder)
