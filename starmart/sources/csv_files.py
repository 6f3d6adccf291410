"""Bulk-loading comma-separated order files into the typed staging table.

Fields bind by position; one header line is skipped. In these files an empty
field is empty text and only ``\\N`` means NULL, while Spark's CSV reader turns
an unquoted empty field into NULL. So every field is read as text, NULL is
turned back into empty text, ``\\N`` into NULL, and the numeric columns are cast
last. A numeric field that is empty or not a valid number becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.csv_fields import NULL_MARK
from starmart.schemas import STAGING


def _escape(text: Column) -> Column:
    """Write backslashes and line breaks as two characters each, so that a record stays on one line."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _unescape(text: Column) -> Column:
    # Between doubled backslashes, a single one can only start a line break.
    between = F.split(text, r"\\\\", -1)
    breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(between, breaks), "\\")


def load_csv(
    spark: SparkSession, path: str, schema: T.StructType = STAGING, multi_line: bool = False, escaped: bool = False
) -> DataFrame:
    """Read CSV files at ``path`` into ``schema``, binding fields by position.

    ``multi_line`` allows quoted line breaks but stops files from being split
    across tasks, so it is off by default. ``escaped`` reads files that ``write_csv``
    wrote with it.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        text = F.coalesce(F.col(f.name), F.lit(""))
        value = F.when(text != NULL_MARK, text)
        if isinstance(f.dataType, T.StringType):
            cols.append((_unescape(value) if escaped else value).alias(f.name))
        else:
            cols.append(F.when(value != "", value).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, escaped: bool = False) -> None:
    """Write rows as CSV that ``load_csv`` reads back unchanged.

    Spaces are kept, quotes are doubled and NULL is written as ``\\N``. With ``escaped``,
    backslashes and line breaks in texts are written with a backslash before them: then
    even a text ``\\N`` differs from NULL, and large files can be split between tasks.
    """
    if escaped:
        df = df.select(*[_escape(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name
                         for f in df.schema.fields])
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
