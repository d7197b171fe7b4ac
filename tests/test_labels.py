"""The label-file parser against a plain line-by-line reading of the same rules."""

import re

import pytest

from starling.sources.labels import parse_label_lines, read_label_files
from starling.sources.tables import read_source


def plain_parse(lines: list[str]) -> set[tuple[str, str, str]]:
    text = "\n".join(lines)
    text = re.sub(r"/\*.*?(\*/|$)", "", text, flags=re.S)
    out: dict[tuple[str, str], tuple[int, str]] = {}
    block = None
    for no, line in enumerate(text.split("\n")):
        m = re.match(r"(?i)^\s*value\s+(\$?[A-Za-z0-9_]+)", line)
        if m:
            block = m.group(1).lstrip("$")
            line = line[m.end():]
        if block is None:
            continue
        body, ended = (line.split(";", 1)[0], True) if ";" in line else (line, False)
        body = body.replace("\t", "").replace("'", "")
        sides = body.split("=")
        if len(sides) == 2:
            code, label = (s.strip(" \r\n") for s in sides)
            out[(block, code)] = (no, label)
        if ended:
            block = None
    rows = {(f, c, lab) for (f, c), (_, lab) in out.items()}
    return rows | {("i94visa", "1", "Business"), ("i94visa", "2", "Pleasure"), ("i94visa", "3", "Student")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_matches_plain_reading(spark, request, folder):
    src = request.getfixturevalue(folder)
    lines_df = read_source(spark, src, "code_label_lines")
    lines = [r["line"] for r in lines_df.orderBy("line_no").collect()]
    got = {tuple(r) for r in parse_label_lines(lines_df).collect()}
    assert got == plain_parse(lines)


def test_edge_rules(spark):
    lines = [
        "/* a comment */\r", "  value $demo  /* 1 = 'in comment' */\r", "   'AB ' = 'O''HARA  '\r",
        "\t'007'\t=\t'X'\r", "   1 = 'a=b'\r", "   '2' = 'first'\r", "   '2' = 'second' ;\r",
        "   '3' = 'after the end'\r", "value other\r", "  9 = 'nine'\r",
    ]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")
    got = {(f, c): lab for f, c, lab in parse_label_lines(df, with_visa=False).collect()}
    assert got == {("demo", "AB"): "OHARA", ("demo", "007"): "X", ("demo", "2"): "second",
                   ("other", "9"): "nine"}


def test_reads_format_files_as_lines(spark, tmp_path):
    path = tmp_path / "labels.sas"
    path.write_bytes(b"value $p\r\n 'A' = 'alpha'\r\n 'B' = 'beta' ;\r\n")
    lines = read_label_files(spark, str(path))
    got = {(f, c, lab) for f, c, lab in parse_label_lines(lines, source="source", with_visa=False).collect()}
    assert got == {("p", "A", "alpha"), ("p", "B", "beta")}


def test_comment_left_open_swallows_lines_until_it_closes(spark):
    lines = ["/* open\r", "value $lost\r", " 'A' = 'x' */ value kept\r", " 'B' = 'y' ;\r"]
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no bigint, line string")
    got = {(f, c, lab) for f, c, lab in parse_label_lines(df, with_visa=False).collect()}
    assert got == {("kept", "B", "y")} == plain_parse(lines) - {
        ("i94visa", "1", "Business"), ("i94visa", "2", "Pleasure"), ("i94visa", "3", "Student")}


def test_files_parse_independently(spark, tmp_path):
    (tmp_path / "a.sas").write_bytes(b"value $p\r\n 'A' = 'alpha'\r\n/* left open\r\n")
    (tmp_path / "b.sas").write_bytes(b" 'Z' = 'not in a block'\r\nvalue m\r\n 1 = 'Air' ;\r\n")
    lines = read_label_files(spark, str(tmp_path))
    got = {(f, c, lab) for f, c, lab in parse_label_lines(lines, source="source", with_visa=False).collect()}
    assert got == {("p", "A", "alpha"), ("m", "1", "Air")}
