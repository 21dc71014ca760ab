"""Line dedup over windows of three lines.

Every three consecutive lines of a text are hashed together; blank lines between them don't
count, and go with the lines around them. A window that occurs more than
once anywhere stays where it occurs first, by document id and place; the lines of its later
occurrences are removed, overlapping windows as one stretch. Long paragraphs are cut into
lines at the ends of sentences, so a repeated passage is found within a paragraph too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bloom import join_few
from starforge.llm.line_frequency import row_key
from starforge.operators.materialize import materialize

WINDOW_LINES = 3
#: A line ends after a line break, or after a full stop, exclamation or question mark and a space.
#: The first part of the pattern only makes it fast: most places fail it at once.
LINE_END = r"(?<=[\n ])(?<=\n|[.!?] )"


def _lines(text: Column) -> Column:
    """The lines of a text with their ends; together they are the text."""
    return F.split(text, LINE_END)


def _stripped(line: Column) -> Column:
    return F.btrim(line, F.lit(" \n\t\r"))


def _line_hashes(text: Column) -> Column:
    """Hash of each line that isn't blank, without its case and end."""
    return F.transform(F.filter(F.transform(_lines(F.lower(text)), _stripped), lambda x: x != ""), lambda x: F.xxhash64(x))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with every later occurrence of a repeated window removed from ``text``.

    A column lines_removed counts the lines taken out; one of that name is replaced. A text
    of fewer than three lines that aren't blank, NULL among them, stays as it is. A text may end up empty. Rows
    that repeat the same id and text are the same occurrence and stay alike.
    """
    kept = documents.drop("lines_removed")
    rows = kept.where(F.col("text").isNotNull()).select(*row_key(), _line_hashes(F.col("text")).alias("h"))
    rows = materialize(rows.where(F.size("h") >= WINDOW_LINES), "line-hashes")
    window = lambda h, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))
    places = F.transform(F.slice("h", 1, F.size("h") - (WINDOW_LINES - 1)),
                         lambda _, i: F.struct(window(F.col("h"), i).alias("window"), i.alias("at")))
    occurrences = (rows.select("key", "text_key", F.explode(places).alias("w")).select("key", "text_key", "w.*"))
    place = F.struct("key", "text_key", "at")
    repeated = materialize(occurrences.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                           .where(F.col("first") != F.col("last")).select("window", "first"), "repeated")
    later = materialize(occurrences.join(repeated, "window").where(place > F.col("first"))
                        .groupBy(F.col("key").alias("__key"), F.col("text_key").alias("__text_key"))
                        .agg(F.array_sort(F.collect_set("at")).alias("__starts")), "later")
    # What stays lies between the end of one occurrence and the start of the next. Starts count
    # the lines that aren't blank; __places says where those lie among all lines.
    bounds = F.concat("__starts", F.array(F.size("__places") + 1))
    after = lambda k: F.get("__starts", k - 1) + WINDOW_LINES
    gaps = F.transform(F.filter(F.transform(bounds, lambda x, k: F.struct(F.when(k == 0, -1).otherwise(after(k)).alias("from"), x.alias("to"))),
                                lambda g: g["to"] > g["from"]),
                       lambda g: F.struct(F.when(g["from"] < 0, 0).otherwise(F.get("__places", g["from"] - 1) + 1).alias("from"),
                                          F.coalesce(F.get("__places", g["to"]), F.size("__lines")).alias("to")))
    parts = F.transform(gaps, lambda g: F.slice("__lines", g["from"] + 1, g["to"] - g["from"]))
    names = kept.columns
    keyed = kept.withColumns({"__key": row_key()[0], "__text_key": row_key()[1]})
    joined, others = join_few(keyed, later, ["__key", "__text_key"])
    joined = joined.unionByName(others)
    places = F.filter(F.transform("__lines", lambda x, i: F.when(_stripped(x) != "", i)), lambda i: i.isNotNull())
    cut = (joined.withColumn("__lines", F.when(F.col("__starts").isNotNull(), _lines(F.col("text"))))
           .withColumn("__places", places)
           .withColumn("__left", F.when(F.col("__starts").isNotNull(), F.flatten(parts))))
    text = F.when(F.col("__starts").isNull(), F.col("text")).otherwise(F.array_join("__left", ""))
    return cut.withColumn("text", text).withColumn(
        "lines_removed", F.coalesce(F.size("__lines") - F.size("__left"), F.lit(0))).select(*names, "lines_removed")
