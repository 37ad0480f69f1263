"""Raw export lines built here: encodings, preamble, quoting, short and long lines."""

import os
import random

from ledgerlink.sources import export_files as X

HEADER = b"ID,First Name,Mail Address"


def lines_df(spark, files):
    rows = [(name, i + 1, bytearray(raw)) for name, lines in files.items() for i, raw in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, raw binary")


def sample(spark):
    # Made-up export files: one UTF-8 with a byte-order mark, one ISO-8859-1.
    return lines_df(spark, {
        "north_20240105.csv": [b"\xef\xbb\xbfStaff export", b"", HEADER, b'1,"Doe, Jane",jane@x', b"2,Ren\xc3\xa9,NA",
                               b"", b'3,"say ""hi""",', b"4,short", b"5,a,b,c"],
        "south_final.csv": [b"Title", b"", HEADER, b"6,Jos\xe9,j@x"],
    })


def test_encodings_and_bom(spark):
    rep = {r["file_name"]: (r["encoding"], r["bom"], r["non_ascii"]) for r in X.encoding_report(sample(spark)).collect()}
    assert rep == {"north_20240105.csv": ("utf-8", True, 1), "south_final.csv": ("iso-8859-1", False, 1)}


def test_rows_quarantine_and_padding(spark):
    decoded = X.decode_lines(sample(spark))
    names = X.header_layout(decoded, 2)
    assert names == ["id", "first_name", "mail_address"]
    rows, quarantined = X.csv_rows(decoded, 2, names)
    got = {(r["file_name"][:5], r["line_no"]): (r["id"], r["first_name"], r["mail_address"]) for r in rows.collect()}
    assert got == {("north", 4): ("1", "Doe, Jane", "jane@x"), ("north", 5): ("2", "René", "NA"),
                   ("north", 7): ("3", 'say "hi"', ""), ("north", 8): ("4", "short", ""),
                   ("south", 4): ("6", "José", "j@x")}
    assert [(r["line_no"], r["fields"]) for r in quarantined.collect()] == [(9, 4)]
    bad = sorted((r["line_no"], r["fields"], r["action"]) for r in X.field_count_report(decoded, 2).collect())
    assert bad == [(8, 2, "padded"), (9, 4, "rejected")]
    pre = {r["file_name"]: (list(r["header"]), r["data_lines"]) for r in X.preamble_report(decoded, 2).collect()}
    assert pre["north_20240105.csv"] == (["ID", "First Name", "Mail Address"], 5)


def test_snapshot_tag(spark):
    df = spark.createDataFrame([("a/b/export_20240105.csv",), ("export_final.csv",), ("x_2024010.csv",)], "f string")
    assert [r[0] for r in df.select(X.snapshot_tag(df.f)).collect()] == ["20240105", "", ""]


def test_read_lines_numbers_each_file(spark, scratch):
    for name, n in (("a.csv", 5), ("b.csv", 3)):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(b"\n".join(f"{name}-{i}".encode() for i in range(1, n + 1)) + b"\n")
    got = sorted((r["file_name"], r["line_no"], bytes(r["raw"]).decode()) for r in X.read_lines(spark, scratch).collect())
    assert got == sorted([("a.csv", i, f"a.csv-{i}") for i in range(1, 6)] + [("b.csv", i, f"b.csv-{i}") for i in range(1, 4)])


def test_a_field_may_hold_thousands_of_quotes(spark):
    quotes = b'""' * 10_000
    decoded = X.decode_lines(lines_df(spark, {"many.csv": [HEADER, b'1,"a,' + quotes + b'",m', b"2,b,c,d"]}))
    rows, quarantined = X.csv_rows(decoded, 0, X.header_layout(decoded, 0))
    assert [tuple(r)[2:] for r in rows.collect()] == [("1", "a," + '"' * 10_000, "m")]
    assert [(r["line_no"], r["text"]) for r in quarantined.collect()] == [(3, "2,b,c,d")]


def test_equal_file_names_in_two_folders_stay_apart(spark, scratch):
    for folder in ("y=1", "y=2"):
        os.mkdir(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "a.csv"), "w") as f:
            f.write(f"{folder}\nsecond\n")
    got = sorted((r["file_name"], r["line_no"], bytes(r["raw"]).decode()) for r in X.read_lines(spark, scratch).collect())
    assert got == [("y=1/a.csv", 1, "y=1"), ("y=1/a.csv", 2, "second"), ("y=2/a.csv", 1, "y=2"), ("y=2/a.csv", 2, "second")]


def plain_records(lines):
    """Records of one file by reading it from front to back, as (first line, fields)."""
    out, start, fields, field, quoted = [], 1, [], None, False
    for at, line in enumerate(lines, 1):
        if not quoted:
            start, fields, field = at, [], None
        i = 0
        while i < len(line):
            c = line[i]
            if quoted:
                if c == '"' and line[i + 1:i + 2] == '"':
                    field, i = field + '"', i + 1
                elif c == '"':
                    quoted = False
                else:
                    field += c
            elif c == ",":
                fields, field = [*fields, field or ""], None
            elif c == '"' and field is None:
                field, quoted = "", True
            else:
                field = (field or "") + c
            i += 1
        if quoted:
            field += "\n"
        else:
            out.append((start, [*fields, field or ""]))
    return out


def test_quoted_fields_may_hold_line_breaks(spark):
    """Random quoting over many lines; the records don't depend on where the blocks of lines are cut."""
    rng = random.Random(11)
    parts = ["a", "b", ",", ",", '"', '""', ' "', '",', ',"', "é"]
    files = {}
    while len(files) < 12:
        lines = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(60)]
        if plain_records([*lines, "end"])[-1][1] == ["end"]:  # files that end outside quotes
            files[f"f{len(files)}.csv"] = lines
    rows = [(name, i, line, "utf-8") for name, lines in files.items() for i, line in enumerate(["a,b", *lines], 1)]
    decoded = spark.createDataFrame(rows, "file_name string, line_no long, text string, encoding string")
    want = {(name, at + 1): len(fields) for name, lines in files.items() for at, fields in plain_records(lines)}
    for block in (3, 7, 50_000):
        found = X.whole_records(decoded, 0, block_lines=block).where("line_no > 1")
        sized = found.select("file_name", "line_no", X.split_fields(found.text).alias("fields"))
        assert {(r[0], r[1]): len(r[2]) for r in sized.collect()} == want


def test_values_of_a_record_over_several_lines(spark):
    # Made-up addresses; the last quote is never closed, so its lines stay records of their own.
    lines = [b"Title with a \" quote", HEADER, b'1,"12 High Street', b"", b'Town, ""North""",a@x', b'2,5" pipe,b@x', b'3,"open', b"4,x,y", b"5,too,many,fields"]
    rows, quarantined, names = X.parse_records(X.decode_lines(lines_df(spark, {"a.csv": lines})), 1)
    assert names == ["id", "first_name", "mail_address"]
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [(3, "1", '12 High Street\n\nTown, "North"', "a@x"), (6, "2", '5" pipe', "b@x"),
                                                            (7, "3", '"open', ""), (8, "4", "x", "y")]
    assert [(r["line_no"], r["fields"]) for r in quarantined.collect()] == [(9, 4)]


def test_contents_of_whole_files(spark):
    files = spark.createDataFrame([("a", bytearray("﻿é;1\r\n\nx".encode())), ("b", bytearray(b"\xe9\n"))], "path string, content binary")
    assert sorted(tuple(r) for r in X.read_contents(files).collect()) == [
        ("a", 1, "é;1", "utf-8"), ("a", 2, "", "utf-8"), ("a", 3, "x", "utf-8"), ("b", 1, "é", "iso-8859-1"), ("b", 2, "", "iso-8859-1")]
