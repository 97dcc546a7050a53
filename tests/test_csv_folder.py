import csv
import io
from itertools import zip_longest
from random import Random
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from starloom.ingest.file_reports import audit_layout, file_record_counts
from starloom.sources import csv_folder
from starloom.sources.archive import unpack
from starloom.sources.csv_folder import CsvFolder, NoMatchingFilesError
from tests.support import assert_same_rows, make_df, settings, write_files

# Synthetic CSV files; the last three have deliberately malformed quoting.
EDGE_CASE_FILES = {
    "MOCK_DATA.csv": 'a,b\r\n1,"x\r\ny"\r\n\r\n"q""r",c:\\d\r\n 2 ,',
    "MOCK_DATA (10).csv": '\n"b","a",b\n1,2,3\n4,5\n6,7,8,9\n""\n \n',
    "MOCK_DATA (2).csv": 'a\n"' + 'line,""still quoted""\n\n' * 20 + '"\nlast\n',
    "MOCK_DATA (3).csv": "a,b\n",
    "MOCK_DATA (4).csv": "",
    "MOCK_DATA (5).csv": 'id,b\r1,"x\ry"\r\r3,4\r\r\n5\n\r6',
    "MOCK_DATA (6).csv": '\nid,"a\n\n""b""\r\nc","d\ne"\n1,2,3\n"4\n",5\n',
    "MOCK_DATA 10:30.csv": "a\n1\n",
    "MOCK_DATA+%41😀.csv": "a\n😀\n😀\n",
    "MOCK_DATA_stray.csv": 'a,b\n12",x\n"y"z,"w\nv"\n3,4\n',
    "MOCK_DATA_unclosed.csv": 'a,b\n1,"never\nclosed\n',
    "MOCK_DATA_unclosed_header.csv": 'a,"b\n1,2\n3,4\n',
}


def _read_sequentially(files: dict[str, str]) -> list[tuple]:
    records = []
    for name in sorted(files):
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(files[name], newline=None)))
        ) or [[]]
        for record_no, cells in enumerate(rows, start=1):
            fields = dict(zip_longest(header, cells[: len(header)]))
            records.append(
                (name, record_no, len(records) + 1, fields, len(cells) - len(header))
            )
    return records


def _read_in_parallel(folder, **options) -> list[tuple]:
    return [
        tuple(row) for row in sorted(CsvFolder(folder, **options).records().collect())
    ]


@pytest.mark.parametrize("chunk_lines", [1, 2, 1024])
def test_parallel_read_matches_sequential_read(folder, chunk_lines):
    # With 1,024-line chunks, some of these files have a chunk boundary inside the header.
    files = EDGE_CASE_FILES | {
        f"MOCK_DATA_{i}.csv": 'id,"a\nb"\n' + "1,2\n" * (chunk_lines - 3)
        for i in range(24)
    }
    write_files(folder, files)
    assert _read_in_parallel(folder, chunk_lines=chunk_lines) == _read_sequentially(
        files
    )


def test_unclosed_quote_fails_fast_when_record_exceeds_size_limit(folder, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_RECORD_BYTES", 100)
    write_files(folder, {"MOCK_DATA.csv": 'a\n1\n"' + "2\n" * 200})
    with pytest.raises(ValueError, match="unclosed quote in record 2 of MOCK_DATA.csv"):
        CsvFolder(folder, chunk_lines=10).records()


def test_read_handles_arbitrary_file_splits(spark, folder, as_if_large, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_BROADCAST_BYTES", 0)
    rng = Random(3)
    random_files = {
        f"MOCK_DATA_{i}.csv": "a,b,c\n"
        + "".join(rng.choices('xé,,""\n\r', k=400))
        + "\n"
        for i in range(6)
    }
    files = EDGE_CASE_FILES | random_files
    write_files(folder, files)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "61",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert _read_in_parallel(folder, chunk_lines=2) == _read_sequentially(files)


def test_chunks_per_row_group_are_bounded(folder):
    write_files(folder, {"MOCK_DATA.csv": "a\n" * 2000})
    chunk_files = CsvFolder(folder, chunk_lines=1)._chunks.inputFiles()
    footers = [pq.read_metadata(urlsplit(uri).path) for uri in chunk_files]
    assert (
        max(
            footer.row_group(i).num_rows
            for footer in footers
            for i in range(footer.num_row_groups)
        )
        == 64
    )


def test_record_counts_use_code_point_order_and_skip_non_matching_files(folder):
    record_counts = {
        "MOCK_DATA.csv": 1,
        "MOCK_DATA (2).csv": 3,
        "MOCK_DATA (10).csv": 2,
        "MOCK_DATA (1).csv": 0,
    }
    ignored_files = [
        "mock_data.csv",
        "MOCK_DATA.csv.bak",
        "year=2023/MOCK_DATA.csv",
        "MOCK_DATA_.csv/MOCK_DATA.csv",
    ]
    write_files(
        folder, {name: "a\n" + "1\n" * count for name, count in record_counts.items()}
    )
    write_files(folder, dict.fromkeys(ignored_files, "a\n1\n"))
    assert_same_rows(
        file_record_counts(CsvFolder(folder)),
        [
            ("MOCK_DATA (1).csv", 1, 0, 0),
            ("MOCK_DATA (10).csv", 2, 2, 2),
            ("MOCK_DATA (2).csv", 3, 3, 5),
            ("MOCK_DATA.csv", 4, 1, 6),
        ],
    )


def test_audit_flags_only_identical_files_as_duplicates(folder):
    text = "a,b\n1,2\n3\n4,5,6\n"
    variants = [
        text,
        text.replace("\n", "\r\n"),
        text[:-1],
        "a,b\n3\n1,2\n4,5,6\n",
        text,
        "z,b,a,Y\n",
    ]
    variants.append(text.replace("\n", "\r"))
    write_files(folder, {f"{i}.csv": variant for i, variant in enumerate(variants)})
    assert_same_rows(
        audit_layout(
            CsvFolder(folder, "*.csv", chunk_lines=3), expected=("a", "b", "c")
        ),
        [
            *((f"{i}.csv", "c", "", False, 1, 1, None) for i in (0, 1, 2, 3, 6)),
            ("4.csv", "c", "", False, 1, 1, "0.csv"),
            ("5.csv", "c", "Y,z", True, 0, 0, None),
        ],
    )


def test_raises_when_no_files_match(folder):
    write_files(folder, {"old/MOCK_DATA.csv": "a\n1\n", "notes.txt": ""})
    for source_folder in (folder, folder / "missing"):
        with pytest.raises(NoMatchingFilesError):
            CsvFolder(source_folder)


def test_unpack_rejects_path_traversal(spark, folder):
    archive_df = make_df(
        spark, "csv_files", [{"file_path": "../outside.csv", "file_text": ""}]
    )
    with pytest.raises(Exception, match="outside the folder"):
        unpack(archive_df, folder / "csv")
    assert folder.names() == ["csv"]
