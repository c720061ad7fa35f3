import gzip

import pytest
from py4j.protocol import Py4JJavaError

from snapmart.session import settings
from snapmart.sources.csv_files import read_csv, write_csv
from tests.odd_rows import TEXTS
from tests.support import assert_rows, largest_task_share

SCHEMA = "a string, b string"


def test_edge_case_strings_round_trip(spark, frame, tmp_path):
    unprintable = ["\r", "\n", " ", "\t", "nul\0", "\ufeffx"]
    values = [*TEXTS, *unprintable, '"', '""', '\\"', "null", "x" * 99_999]
    rows = [(a, b) for a in values for b in values] + [("a", "b")]
    write_csv(frame(SCHEMA, rows), str(tmp_path / "rows"))
    result_df = read_csv(spark, str(tmp_path / "rows"), SCHEMA)
    assert_rows(result_df, [(a or None, b or None) for a, b in rows])


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a\n1\n", "a,b\n1,2,3\n"])
def test_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="rows.csv"):
        read_csv(spark, str(tmp_path / "rows.csv"), SCHEMA).collect()


@pytest.mark.parametrize("header", ["a,b", '"a","b"'])
def test_lf_and_crlf_files_parse_identically(spark, tmp_path, header):
    lines = [header, "x,3", '"two\r\nlines\n","4\r"', "y,", ""]
    (tmp_path / "unix [1].csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows%20.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "windows.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    expected = [("x", "3"), ("two\r\nlines\n", "4\r"), ("y", None)]
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA), expected * 3)


def test_single_line_mode_splits_file_across_tasks(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"a,b\r\n" + b'"x,""y",3\r\n' * 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = read_csv(spark, str(tmp_path / "rows.csv"), SCHEMA, single_line=True)
        assert largest_task_share(df) < 0.2
        assert_rows(df, [('x,"y', "3")] * 1000)
