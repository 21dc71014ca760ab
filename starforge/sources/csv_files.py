"""Write sheets as CSV files and read CSV files back through the staging decoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.exports import decode_files

#: A task decodes a file as a whole, so files stay small however large the table is.
RECORDS_PER_FILE = 100_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, ',' separator and '"' quoting with doubled quotes.

    NULL is written as an empty field and '' as a quoted empty field, so the two stay
    apart; leading and trailing spaces are kept. Replaces earlier output. A file holds
    ``RECORDS_PER_FILE`` records at most.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").option("encoding", "UTF-8").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Decode every CSV part file of a folder as the given sheet, in the tasks that read them."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
             .select(F.xxhash64("path").alias("file_id"), F.lit("csv").alias("format"),
                     F.lit(sheet).alias("sheet"), "content"))
    return decode_files(files)


def stage_csv(spark: SparkSession, paths: list[str], columns: list[str], null_sentinel: str = "\u0000") -> DataFrame:
    """Load CSV files with Spark's reader into all-text columns, unconverted.

    For files that need no record positions: the reader splits large files across
    tasks. Quoted empty values stay '' and empty fields NULL through an unlikely
    sentinel as the null marker.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
            .option("nullValue", null_sentinel).option("emptyValue", "")
            .csv(paths))
