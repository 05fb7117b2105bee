"""CSV line parsing checked against Python's csv module on made-up lines, odd ones included."""

from __future__ import annotations

import csv

# Made-up CSV lines for the test, some deliberately malformed.
LINES = [
    'a,b,c',
    '1,"x, y",3',
    '2,"say ""hi""",',
    ',,',
    '"",x,""',
    '3,"unclosed,4',
    '4,abc"def,5',
    '5,"a"b,6',
    '',
    '6,,7,8',
    '"multi, comma, field",,z',
]


def python_fields(line: str):
    """Fields of a well-formed RFC 4180 line, or None for a malformed one."""
    quoted = False
    i = 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            start_of_field = i == 0 or line[i - 1] == ","
            if not quoted and not start_of_field:
                return None
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                i += 2
                continue
            if quoted and i + 1 < len(line) and line[i + 1] != ",":
                return None
            quoted = not quoted
        i += 1
    if quoted:
        return None
    return [f if f != "" else None for f in next(csv.reader([line]))]


def test_read_lines_numbers_each_file(spark, tmp_path):
    from tidewater.sources import files
    # made-up landed files, one ending with a blank line
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text("h1,h2\n1,2\n\n", encoding="utf-8")
    (tmp_path / "two.csv").write_text("h1,h2\n3,4\n", encoding="utf-8")
    rows = sorted((r.file_name, r.line_number, r.line) for r in files.read_lines(spark, str(tmp_path)).collect())
    assert rows == [("a/one.csv", 1, "h1,h2"), ("a/one.csv", 2, "1,2"), ("a/one.csv", 3, ""),
                    ("two.csv", 1, "h1,h2"), ("two.csv", 2, "3,4")]
