from pyspark.sql import functions as F

from snapmart.functions.text import parse_csv_fields, parse_unsigned_int
from tests.support import assert_rows


def test_parse_unsigned_int_accepts_only_one_to_nine_ascii_digits(frame):
    valid = {"0": 0, "007": 7, "999999999": 999_999_999}
    invalid = [
        None,
        "",
        "1000000000",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "1e3",
        "1O",
        "\u0663",
    ]
    df = frame("text string", [(text,) for text in [*valid, *invalid]])
    expected = [*valid.items(), *((text, None) for text in invalid)]
    assert_rows(df.select("text", parse_unsigned_int("text")), expected)


def test_parse_csv_fields_splits_valid_lines_and_rejects_malformed(frame):
    # The lines that map to None are intentionally malformed.
    cases = {
        "a,b,c": ["a", "b", "c"],
        ',"",': [None, None, None],
        '"a,b","""", c\\': ["a,b", '"', " c\\"],
        '"' + '"",' * 20_000 + '",b,c': ['",' * 20_000, "b", "c"],
        "a,b": None,
        "a,b,c,": None,
        'a,b"b,c': None,
        'a,"b,c': None,
        'a,"b" ,c': None,
        'a,b,"c"\n': None,
    }
    parsed_df = frame("line string", zip(cases)).select(
        "line", parse_csv_fields(F.col("line"), 3)
    )
    assert_rows(parsed_df, cases.items())
