"""Delimited export files read as lines: encoding, preamble, header, fields.

Export files arrive as raw lines - ``file_name, line_no, raw`` with ``raw``
the line's bytes - either from a table or from files through ``read_lines``.
Working on lines keeps every file spread over many tasks: the per-file
decisions (encoding, header) are small aggregates joined back, so a file
holding a large share of all lines never lands in one task.

A quoted field may hold line breaks.  Whether a line begins inside one depends on all lines
before it, so ``record_spans`` works that out in blocks: a line, like a whole block of lines,
either keeps, sets or reverses "inside quotes", and such effects can be combined in any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.session import stage

_BOM_HEX = "EFBBBF"
# A field that opens with a double quote, up to the separator after its closing quote; and one still
# open at the end of the line.  Inner quotes are doubled; a quote inside a plain field is ordinary text.
# The possessive repeats run in a loop; plain ones recurse, and many quotes overflow the stack.
_OPEN = '"[^"]*+(?:""[^"]*+)*+'
_QUOTED = _OPEN + '"[^{sep}]*+'
_FIELD = f"{_QUOTED}|[^{{sep}}]*+"
_ENDS_OPEN = f'^(?:(?:{_QUOTED}|(?!")[^{{sep}}]*+){{sep}})*+{_OPEN}$'
#: Lines whose effects are combined by one task.
BLOCK_LINES = 50_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``file_name, line_no, raw`` (bytes), numbered from 1 per file.

    ``file_name`` includes the folders below ``path``, so equal names in two of them stay
    apart; where ``path`` is a pattern, it is the whole path.  Each file split is numbered on its own: per (file, split) line counts are
    summed in order over the splits of each file - a table with one row per
    split - and joined back, so no task needs a whole file.
    """
    text = spark.read.format("text").load(path)
    below = F.regexp_replace(F.substring_index(F.col("_metadata.file_path"), path.rstrip("/") + "/", -1), "[^/]*$", "")
    lines = text.select(F.concat(below, F.col("_metadata.file_name")).alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_seq"),
                        F.col("value").cast("binary").alias("raw"))
    blocks = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = lines.join(blocks.select("file_name", "_block", "_first", "_offset"), ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "raw")


def has_bom(raw: Column) -> Column:
    return F.hex(F.substring(raw, 1, 3)) == F.lit(_BOM_HEX)


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: 'utf-8' when every line is valid UTF-8, else 'iso-8859-1'; and whether line 1 has a BOM."""
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    return lines.groupBy("file_name").agg(
        F.when(F.bool_and(valid), F.lit("utf-8")).otherwise(F.lit("iso-8859-1")).alias("encoding"),
        F.coalesce(F.bool_or((F.col("line_no") == 1) & has_bom(F.col("raw"))), F.lit(False)).alias("bom"))


def decode_lines(lines: DataFrame, encodings: DataFrame | None = None) -> DataFrame:
    """Lines as text, each file decoded with its chosen encoding, a leading BOM dropped.

    Adds ``text`` and ``encoding``.  ``encodings`` holds the choice where it is known already.
    """
    enc = (encodings if encodings is not None else file_encodings(lines)).select("file_name", "encoding")
    raw = F.when((F.col("line_no") == 1) & has_bom(F.col("raw")), F.expr("substr(raw, 4)")).otherwise(F.col("raw"))
    text = F.when(F.col("encoding") == "utf-8", F.decode(raw, "UTF-8")).otherwise(F.decode(raw, "ISO-8859-1"))
    return lines.join(enc, "file_name").withColumn("text", text)


def read_contents(files: DataFrame) -> DataFrame:
    """Decoded lines, as from ``decode_lines``, of files given whole as ``path, content`` (bytes)."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    body = F.when(has_bom(F.col("content")), F.expr("substr(content, 4)")).otherwise(F.col("content"))
    text = F.when(valid, F.decode(body, "UTF-8")).otherwise(F.decode(body, "ISO-8859-1"))
    lines = files.select(F.col("path").alias("file_name"), F.when(valid, "utf-8").otherwise("iso-8859-1").alias("encoding"),
                         F.posexplode(F.split(text, "\r?\n")).alias("line_no", "text"))
    return lines.select("file_name", (F.col("line_no") + 1).cast("long").alias("line_no"), "text", "encoding")


def encoding_report(lines: DataFrame) -> DataFrame:
    """Per file: encoding, bom and the number of characters above U+007F after decoding."""
    decoded = decode_lines(lines)
    non_ascii = F.length("text") - F.length(F.regexp_replace("text", r"[^\x00-\x7F]", ""))
    counts = decoded.groupBy("file_name").agg(F.sum(non_ascii).cast("long").alias("non_ascii"))
    return file_encodings(lines).join(counts, "file_name").select("file_name", "encoding", "bom", "non_ascii")


def split_fields(text: Column, sep: str = ",") -> Column:
    """Fields of a delimited record: split outside quoted fields, kept exactly as written."""
    return F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(f"{sep}({_FIELD.format(sep=sep)})"), F.lit(1))


def _combined(rows: DataFrame, order: str, *parts: str) -> DataFrame:
    """Add ``set`` and ``turns``: the joint effect of all rows of a part up to each one.

    A row tells whether text after it is inside quotes (1) or not (0), if it was not before
    (``from_out``) and if it was (``from_in``).  Equal answers set the state, crossed ones reverse it.
    """
    so_far = Window.partitionBy(*parts).orderBy(order)
    turned = rows.withColumn("turns", F.sum(F.when(F.col("from_out") > F.col("from_in"), 1).otherwise(0)).over(so_far))
    fixed = F.when(F.col("from_out") == F.col("from_in"), (F.col("from_out") + F.col("turns")) % 2)
    return turned.withColumn("set", F.last(fixed, ignorenulls=True).over(so_far))


def _inside(start: Column) -> Column:
    """The state after a row of ``_combined`` when its part starts with the given one."""
    return (F.coalesce(F.col("set"), start) + F.col("turns")) % 2


def record_spans(decoded: DataFrame, skip: int, sep: str = ",", block_lines: int = BLOCK_LINES) -> DataFrame:
    """``file_name, first_line, last_line`` of each record that spans several lines.

    Only lines after the header that hold a quote matter.  A quote that is never closed in its file opens
    nothing: the lines after it stay records of their own.
    """
    rule = _ENDS_OPEN.format(sep=sep)
    quoting = decoded.where((F.col("line_no") > skip + 1) & F.col("text").contains('"')).select(
        "file_name", "line_no", F.floor(F.col("line_no") / block_lines).alias("block"), F.col("text").rlike(rule).cast("int").alias("from_out"),
        F.concat(F.lit('"'), "text").rlike(rule).cast("int").alias("from_in"))
    effects = stage(_combined(quoting.where("from_out >= from_in"), "line_no", "file_name", "block"), name="quotes")
    ends = effects.groupBy("file_name", "block").agg(F.max_by(F.struct("set", "turns"), "line_no").alias("end")).select("file_name", "block", "end.*")
    ends = ends.select("file_name", "block", _inside(F.lit(0)).alias("from_out"), _inside(F.lit(1)).alias("from_in"))
    by_block = Window.partitionBy("file_name").orderBy("block")
    starts = _combined(ends, "block", "file_name").withColumn("start", F.lag(_inside(F.lit(0)), 1, 0).over(by_block)).select("file_name", "block", "start")
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    states = effects.join(starts, ["file_name", "block"]).withColumn("after", _inside(F.col("start")))
    changes = states.withColumn("before", F.coalesce(F.lag("after").over(in_block), "start")).where(F.col("before") != F.col("after"))
    # Lines that open and close a field take turns, so a record begins at the change before the one that ends it.
    changes = stage(changes.select("file_name", "block", "line_no", "after"), name="quote-changes")
    last = changes.groupBy("file_name", "block").agg(F.max("line_no").alias("last"))
    earlier = last.withColumn("earlier", F.lag("last").over(by_block)).drop("last")
    first = F.coalesce(F.lag("line_no").over(in_block), "earlier")
    return changes.join(earlier, ["file_name", "block"]).withColumn("first_line", first).where("after = 0").select(
        "file_name", "first_line", F.col("line_no").alias("last_line"))


def whole_records(decoded: DataFrame, skip: int, sep: str = ",", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Decoded lines with those of one record joined by line feeds, under the number of its first line.

    A record is held by one task; the lines of a file are not.
    """
    spans = stage(record_spans(decoded, skip, sep, block_lines), name="records")
    if spans.isEmpty():
        return decoded
    members = spans.select("file_name", "first_line", F.explode(F.sequence("first_line", "last_line")).alias("line_no"))
    lines = decoded.select("file_name", "line_no", "text", "encoding").join(members, ["file_name", "line_no"], "left")
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    joined = lines.where("first_line is not null").groupBy("file_name", "first_line", "encoding").agg(F.array_join(in_order["text"], "\n").alias("text"))
    return lines.where("first_line is null").drop("first_line").unionByName(joined.withColumnRenamed("first_line", "line_no"))


def unquote(field: Column) -> Column:
    """Value of a field: surrounding double quotes removed and doubled inner quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def is_blank(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", "") == ""


def headers(decoded: DataFrame, skip: int, sep: str = ",") -> DataFrame:
    """Per file, the header line after ``skip`` preamble lines: its fields exactly as written."""
    return decoded.where(F.col("line_no") == skip + 1).select("file_name", split_fields(F.col("text"), sep).alias("header"))


def column_names(header: Column, as_written: bool = False) -> Column:
    """Output names: the header fields unquoted, stripped, lowercased, spaces as underscores; or just unquoted and stripped."""
    return F.transform(header, lambda h: F.trim(unquote(h)) if as_written else F.regexp_replace(F.lower(F.trim(unquote(h))), " ", "_"))


def data_lines(decoded: DataFrame, skip: int, sep: str = ",") -> DataFrame:
    """Non-blank lines after the header, with their fields unquoted and the field count."""
    body = decoded.where((F.col("line_no") > skip + 1) & ~is_blank(F.col("text")))
    fields = split_fields(F.col("text"), sep)
    return body.select("file_name", "line_no", "text", F.transform(fields, unquote).alias("fields"),
                       F.size(fields).alias("n_fields"))


def preamble_report(decoded: DataFrame, skip: int, sep: str = ",") -> DataFrame:
    """Per file: its header and the number of non-blank lines after it."""
    counts = data_lines(decoded, skip, sep).groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("data_lines"))
    return (headers(decoded, skip, sep).join(counts, "file_name", "left")
            .select("file_name", "header", F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines")))


def field_count_report(decoded: DataFrame, skip: int, sep: str = ",") -> DataFrame:
    """Data lines whose field count differs from their file's header: 'rejected' if longer, 'padded' if shorter."""
    width = headers(decoded, skip, sep).select("file_name", F.size("header").alias("_width"))
    lines = data_lines(decoded, skip, sep).join(width, "file_name")
    bad = lines.where(F.col("n_fields") != F.col("_width"))
    action = F.when(F.col("n_fields") > F.col("_width"), "rejected").otherwise("padded")
    return bad.select("file_name", "line_no", F.col("n_fields").cast("int").alias("fields"), action.alias("action"))


def header_layout(decoded: DataFrame, skip: int, sep: str = ",") -> list[str]:
    """Output column names over all files, by the place where they come first in a header."""
    return layout_names(headers(decoded, skip, sep))


def layout_names(found: DataFrame, as_written: bool = False) -> list[str]:
    placed = found.select(F.posexplode(column_names(F.col("header"), as_written)).alias("place", "name"))
    names = [r["name"] for r in placed.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    return names


def csv_rows(decoded: DataFrame, skip: int, names: list[str], sep: str = ",", found: DataFrame | None = None,
             as_written: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse data lines by their file's header into (rows, quarantined).

    Values are text exactly as unquoted; a short line is padded with blanks;
    a line with more fields than its header is quarantined with its file name,
    line number and text.  ``found`` holds the headers where they are known already.
    """
    hdr = (found if found is not None else headers(decoded, skip, sep)).select(
        "file_name", column_names(F.col("header"), as_written).alias("_names"))
    lines = data_lines(decoded, skip, sep).join(hdr, "file_name")
    too_long = F.col("n_fields") > F.size("_names")
    values = [F.coalesce(F.get(F.col("fields"), F.array_position(F.col("_names"), F.lit(n)).cast("int") - 1),
                         F.lit("")).alias(n) for n in names]
    rows = lines.where(~too_long).select("file_name", "line_no", *values)
    quarantined = lines.where(too_long).select("file_name", "line_no", F.col("n_fields").cast("int").alias("fields"), "text")
    return rows, quarantined


def parse_records(decoded: DataFrame, skip: int, sep: str = ",", as_written: bool = False) -> tuple[DataFrame, DataFrame, list[str]]:
    """(rows, quarantined, column names) of decoded lines; records may span lines, headers are read once."""
    records = whole_records(decoded, skip, sep)
    found = stage(headers(decoded, skip, sep), name="headers")
    names = layout_names(found, as_written)
    return *csv_rows(records, skip, names, sep, found, as_written), names


def snapshot_tag(name: Column) -> Column:
    """Last 8 characters of a file name without its final extension when all are digits, else blank."""
    base = F.regexp_replace(F.regexp_extract(name, r"([^/\\]*)$", 1), r"\.[^.]*$", "")
    tail = F.substring(base, -8, 8)
    return F.when((F.length(base) >= 8) & tail.rlike(r"^[0-9]{8}$"), tail).otherwise(F.lit(""))
