"""Suggestions for a person to confirm: partners for unlinked rows, and column pairs for a mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.dates import lenient_dates
from ledgerlink.functions.text import normalize_text
from ledgerlink.operators.prepare import dealt_anew, q

MAX_EDITS = 2
#: Names up to this length are found by their text without two characters, longer ones by a third of it.
SHORT_NAME = 40


def _without_one(texts: Column) -> Column:
    """Every text of an array with one character left out."""
    def each(text: Column) -> Column:
        shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.overlay(text, F.lit(""), i, F.lit(1)))
        return F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.transform(texts, each)))


def _deletions(name: Column) -> Column:
    """The name and all it can become by leaving out one or two characters."""
    once = _without_one(F.array(name))
    return F.array_distinct(F.concat(F.array(name), once, _without_one(once)))


def _thirds(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of three even parts of a text of the given length."""
    cuts = [F.lit(0), F.floor(length / 3), F.floor(2 * length / 3), length]
    return [((a + 1).cast("int"), (b - a).cast("int")) for a, b in zip(cuts, cuts[1:])]


def _own_thirds(name: Column) -> Column:
    """The three parts of a name, marked with their number and the name's length."""
    size = F.length(name)
    return F.array(*[F.concat_ws(" ", F.lit(f"part {i}"), size, F.substring(name, start, count)) for i, (start, count) in enumerate(_thirds(size))])


def _possible_thirds(name: Column) -> Column:
    """The parts that a name at most two edits away could share with this one, marked alike."""
    found = []
    for change in range(-MAX_EDITS, MAX_EDITS + 1):
        size = F.length(name) + change
        for i, (start, count) in enumerate(_thirds(size)):
            found += [F.concat_ws(" ", F.lit(f"part {i}"), size, F.substring(name, start + shift, count)) for shift in range(-MAX_EDITS, MAX_EDITS + 1)]
    return F.array_distinct(F.array(*found))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """``day, left_name, right_name, edits``: names of the same day at most two edits apart.

    Both inputs hold distinct ``day, name``.  Two names so close become equal when each loses at
    most two characters, so they are joined on what is left of them and then compared: a day shared
    by a large part of all rows is no hot key.  A long name would leave too many such texts.  Of its
    three parts two edits spare one at least, moved by two places at most, and that part is joined on.
    """
    def keyed(names: DataFrame, side: str, parts) -> DataFrame:
        name, size = F.col("name"), F.length("name")
        none = F.array().cast("array<string>")
        # Names close to the limit take part in both ways, as their partner may lie on either side of it.
        keys = F.concat(F.when(size <= SHORT_NAME, _deletions(name)).otherwise(none), F.when(size > SHORT_NAME - MAX_EDITS, parts(name)).otherwise(none))
        return names.select("day", name.alias(f"{side}_name"), F.explode(keys).alias("key")).withColumn("key", F.xxhash64("day", "key"))

    edits = F.levenshtein("left_name", "right_name", MAX_EDITS)
    near = keyed(left, "left", _own_thirds).join(keyed(right, "right", _possible_thirds).withColumnRenamed("day", "right_day"), "key")
    near = near.where((F.col("day") == F.col("right_day")) & (edits >= 0))
    return near.select("day", "left_name", "right_name").distinct().withColumn("edits", edits)


def suggest_links(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left_id, right_id, day, left_name, right_name, edits`` for rows of the same day and nearly the same name.

    Both inputs hold ``id, day, name``.  A null day and a blank or null name suggest nothing.  A row may
    be in several suggestions, and all are returned.
    """
    left, right = (side.where(F.col("day").isNotNull() & (F.col("name") != "")) for side in (left, right))
    names = similar_names(*(side.select("day", "name").distinct() for side in (left, right)))
    with_left = dealt_anew(names).join(left.select(F.col("id").alias("left_id"), "day", F.col("name").alias("left_name")), ["day", "left_name"])
    return with_left.join(right.select(F.col("id").alias("right_id"), "day", F.col("name").alias("right_name")), ["day", "right_name"]).select(
        "left_id", "right_id", "day", "left_name", "right_name", "edits")


def _column_values(texts: DataFrame, side: str) -> DataFrame:
    """``side, field, value, n``: the distinct comparable values of every column with their rows."""
    long = texts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), normalize_text(q(c)).alias("value")) for c in texts.columns])))
    dated = lenient_dates(long.where(F.col("value") != ""), {"value": "date"})
    plain = F.regexp_replace(F.coalesce(F.date_format("date", "yyyy-MM-dd"), "value"), r"[^\p{L}\p{Nd}]", "")
    return dated.select(F.lit(side).alias("side"), "field", plain.alias("value")).where(F.col("value") != "").groupBy("side", "field", "value").agg(
        F.count(F.lit(1)).alias("n"))


def suggest_mapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a left and a right column that share values, and how strongly.

    Both inputs hold text columns only.  Values are compared without case, outer white space and
    punctuation, dates in one form.  The values of all columns are grouped once: each value then
    knows the columns that hold it, a list no longer than the tables are wide, and adds to the
    counts of their pairs.  No two columns are joined.
    """
    values = _column_values(left, "left").unionByName(_column_values(right, "right"))

    def holders(side: str) -> Column:
        return F.collect_list(F.when(F.col("side") == side, F.struct("field", (F.col("n") == 1).alias("once"))))

    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("once")))
    by_value = values.groupBy("value").agg(holders("left").alias("l"), holders("right").alias("r"))
    # A missing partner stands for the column itself, which gives its number of values.
    pairs = by_value.select(F.explode(F.concat("l", none)).alias("l"), "r").select("l", F.explode(F.concat("r", none)).alias("r"))
    counts = pairs.groupBy(F.col("l.field").alias("left_field"), F.col("r.field").alias("right_field")).agg(
        F.count(F.lit(1)).alias("values"), F.count_if(F.col("l.once") & F.col("r.once")).alias("single_values"))
    own_left = F.max(F.when(F.col("right_field").isNull(), F.col("values"))).over(Window.partitionBy("left_field"))
    own_right = F.max(F.when(F.col("left_field").isNull(), F.col("values"))).over(Window.partitionBy("right_field"))
    sized = counts.withColumn("left_values", own_left).withColumn("right_values", own_right).where("left_field is not null and right_field is not null")
    shared = F.col("values")
    overlap = shared / (F.col("left_values") + F.col("right_values") - shared)
    best = Window.partitionBy("left_field").orderBy(F.desc("overlap"), "right_field")
    return sized.withColumn("overlap", overlap).select("left_field", "right_field", "left_values", "right_values", shared.alias("shared_values"),
                                                       "single_values", "overlap", F.row_number().over(best).alias("place"))
