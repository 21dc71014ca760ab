"""Quality rules for texts: base counts, and lines that a host repeats over its documents.

A line that many documents of one host share is furniture: menus, footers, notices. Lines
are compared by a hash of their normalised text. A line counts once for each different
document; documents whose lines are all the same are copies of one text and count once, so
a text does not lose its lines for having been copied. Lines above the limit are removed,
and a document of which too little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bloom import join_few
from starforge.operators.materialize import materialize

#: White space, as a regular expression class.
SPACE = r"\x20\x09-\x0D"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Different documents of a host that may have a line.
MAX_LINE_DOCUMENTS = 50
#: Share of its words that a document has to keep.
MIN_LEFT = 0.2
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def row_key() -> list[Column]:
    """Names a row by its id and text, for tables that repeat ids. Equal rows share it."""
    return [F.coalesce("doc_id", F.lit(-1)).alias("key"), F.xxhash64("doc_id", "text").alias("text_key")]


def base_features(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    count = lambda n: n.cast("long")
    out = documents.withColumns({
        "__words": F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""),
        "__lines": F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")) != ""),
        "n_symbols": count(F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", "")))})
    out = out.withColumns({
        "n_words": count(F.size("__words")),
        "word_chars": count(F.length(F.array_join("__words", ""))),
        "n_dup_lines": count(F.size("__lines") - F.size(F.array_distinct("__lines"))),
        "__windows": F.when(F.size("__words") >= WINDOW_WORDS, F.transform(
            F.sequence(F.lit(1), F.size("__words") - (WINDOW_WORDS - 1)),
            lambda i: F.xxhash64(F.slice("__words", i, WINDOW_WORDS))))}).drop("__words", "__lines")
    # Most texts repeat nothing; only the others sort their windows to find equal neighbours.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    out = out.withColumn("__sorted", F.when(repeats, F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("__sorted", k)["h"] == x["h"], F.lit(False))
    starts = F.array_sort(F.transform(F.filter("__sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(  # words that windows from these starts on cover together
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return out.withColumn("n_repeat_words", count(F.coalesce(covered, F.lit(0)))).drop("__windows", "__sorted")


def _folded(text: Column) -> Column:
    """Every line after folding case and white space."""
    folded = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(folded, "\n"), F.trim)


def _lines(text: Column) -> Column:
    """Hash and words of every line that has a word."""
    lines = F.filter(_folded(text), lambda x: x != "")
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("hash"), F.size(F.split(x, " ")).alias("words")))


def _judged(documents: DataFrame, host: str, max_line_documents: int, min_left: float) -> DataFrame:
    rows = base_features(documents.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")))
    rows = materialize(rows.select("doc_id", "host", *COUNTS, *row_key(), _lines(F.col("text")).alias("lines")), "lines")
    each = (rows.select("host", F.xxhash64("lines.hash").alias("copy_of"), F.explode(F.array_distinct("lines.hash")).alias("hash"))
            .groupBy("host", "hash", "copy_of").agg(F.lit(1).alias("one")))
    frequent = materialize(each.groupBy("host", "hash").count().where(F.col("count") > max_line_documents).select("host", "hash"), "frequent")
    # Equal rows share their key and count once.
    removed = (rows.select("key", "text_key", "host", "lines").distinct()
               .select("key", "text_key", "host", F.explode("lines").alias("line"))
               .select("key", "text_key", "host", "line.*").join(frequent, ["host", "hash"])
               .groupBy("key", "text_key", "host").agg(F.sum("words").alias("removed"), F.collect_set("hash").alias("frequent")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (rows.drop("lines").join(removed, ["key", "text_key", "host"], "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= min_left * F.col("n_words"))))


def judge_documents(documents: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
                    min_left: float = MIN_LEFT) -> DataFrame:
    """The counts of every row with base_failed and kept.

    ``documents`` has doc_id, text and the column named by ``host``; rows without a host
    form one together. base_failed: fewer than 20 words, or more than 30 % of them in
    repeated passages of eight words, so NULL and empty texts fail. kept: not failed, and at
    least ``min_left`` of the words stand on lines that no more than ``max_line_documents``
    different documents of the host have. Repeated rows are each judged.
    """
    return _judged(documents, host, max_line_documents, min_left).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good_documents(documents: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
                        min_left: float = MIN_LEFT) -> DataFrame:
    """The rows of ``documents`` that ``judge_documents`` keeps, without the lines above the limit.

    A column n_chars, if there is one, follows a text that lost lines; all else stays as it is.
    """
    judged = _judged(documents, host, max_line_documents, min_left)
    changed = materialize(judged.where(~F.col("kept") | F.col("frequent").isNotNull()).select(
        F.col("key").alias("__key"), F.col("text_key").alias("__text_key"), F.col("host").alias("__host"),
        F.col("kept").alias("__kept"), F.when(F.col("kept"), F.col("frequent")).alias("__frequent"))
        .dropDuplicates(["__key", "__text_key", "__host"]), "changed")
    names = documents.columns
    keyed = documents.withColumns({"__key": row_key()[0], "__text_key": row_key()[1],
                                   "__host": F.coalesce(F.col(host).cast("string"), F.lit(""))})
    joined, others = join_few(keyed, changed, ["__key", "__text_key", "__host"])
    stay = joined.unionByName(others).where(F.coalesce("__kept", F.lit(True)))
    left = F.zip_with(F.split("text", "\n"), _folded(F.col("text")),
                      lambda line, folded: F.when(~F.array_contains("__frequent", F.xxhash64(folded)), line))
    cut = F.col("__frequent").isNotNull()
    stay = stay.withColumn("text", F.when(cut, F.array_join(left, "\n")).otherwise(F.col("text")))
    if "n_chars" in names:
        stay = stay.withColumn("n_chars", F.when(cut, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return stay.select(names)
