"""The raw catalog line parser against a plain Python parse of the same lines."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from shoplake import schemas
from shoplake.plans import files
from shoplake.sources.tables import read_table
from tests.conftest import tables

FIELDS = schemas.PRODUCTS.fields


def _convert(name, raw):
    kind = schemas.PRODUCTS[name].dataType.simpleString()
    if kind == "string":
        return None if raw in ("", "NA") else raw
    text = raw.strip()
    if text in ("", "NA"):
        return None
    if kind == "double":
        if text.lower() == "nan":
            return float("nan")
        import re
        if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text):
            raise ValueError(text)
        return float(text)
    if kind == "bigint":
        import re
        if not re.fullmatch(r"[+-]?\d+", text):
            raise ValueError(text)
        return int(text)
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    raise ValueError(text)


def _split(text):
    """Read a whole file character by character: (first line, raw text, fields, closed) per record."""
    at, line = 0, 1
    while at < len(text):
        begin, fields, closed = at, [], True
        while True:
            field = ""
            if text[at] == '"':
                at += 1
                while at < len(text) and (text[at] != '"' or text[at + 1:at + 2] == '"'):
                    if text[at] == '"' or text[at:at + 2] == '\\"':
                        field, at = field + '"', at + 2
                    else:
                        field, at = field + text[at], at + 1
                closed = at < len(text)
                at += 1
            while closed and text[at] not in ",\n":
                field, at = field + text[at], at + 1
            fields.append(field)
            if not closed or text[at] == "\n":
                break
            at += 1
        if not closed:  # the quote opened nothing
            at = text.index("\n", begin)
        yield line, text[begin:at], fields, closed
        line += text.count("\n", begin, at + 1)
        at += 1


def _python_parse(rows):
    """Sequential parse of each file in line order."""
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file].append((r.line_no, r.line))
    loaded, bad = {}, {}
    for name, lines in by_file.items():
        lines.sort()
        for no, record, fields, closed in _split("".join((text or "") + "\n" for _, text in lines[1:])):
            start = lines[no][0]
            if not record.strip():
                continue
            if not closed:
                bad[(name, start)] = "field_count"
            elif len(fields) != len(FIELDS):
                bad[(name, start)] = "field_count"
            else:
                try:
                    loaded[(name, start)] = tuple(_convert(f.name, v) for f, v in zip(FIELDS, fields))
                except ValueError:
                    bad[(name, start)] = "bad_value"
    return loaded, bad


def _same(a, b):
    return all((x is None and y is None) or x == y or
               (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_matches_sequential_parse(spark, scale):
    folder = tables(scale)
    want_loaded, want_bad = _python_parse(read_table(spark, folder, "catalog_lines").collect())
    got = {(r.file, r.line_no): tuple(r[f.name] for f in FIELDS)
           for r in files.catalog_csv_load(spark, folder).collect()}
    got_bad = {(r.file, r.line_no): r.reason for r in files.catalog_csv_quarantine(spark, folder).collect()}
    assert set(got) == set(want_loaded)
    assert all(_same(got[k], want_loaded[k]) for k in got)
    assert got_bad == want_bad
