"""Delimited text: typed CSV/TSV reading and writing, strict edge lists, sharded files.

Quoting follows RFC 4180: fields holding the separator, quotes or line breaks are quoted,
inner quotes are doubled, nulls are empty fields and empty strings are written as "".
Leading and trailing blanks are kept on both sides of a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

#: A mark that no text holds: unquoted empty fields take it and so become null.
_NEVER = "\u0000"
_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    single_file: bool = False, order_by=None) -> str:
    """Write ``df`` as delimited text under the folder ``path``.

    ``single_file`` merges the output into one part file; use it only for results of
    bounded size (reports, histograms), since one task writes everything.  ``order_by``
    sorts the lines; with ``single_file`` the sort runs inside that one task.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by is not None:
            out = out.sortWithinPartitions(*order_by)
    elif order_by is not None:
        out = out.orderBy(*order_by)
    (out.write.mode("errorifexists")
        .option("sep", sep).option("header", str(header).lower())
        .option("quote", '"').option("escape", '"').option("escapeQuotes", "true")
        .option("nullValue", "").option("emptyValue", '""')
        .options(**_KEEP_BLANKS)
        .csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
                   header: bool = False, multi_line: bool = True) -> DataFrame:
    """Read delimited text with a declared schema; empty fields are null, and quoted ones empty text.

    Quoted fields may span lines, for which a task must read a file from its start.  Without
    such fields set ``multi_line`` to false, and large files are split between tasks.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", str(header).lower())
            .option("quote", '"').option("escape", '"').option("multiLine", str(multi_line).lower())
            .option("nullValue", _NEVER).option("emptyValue", "")
            .options(**_KEEP_BLANKS)
            .option("mode", "FAILFAST")
            .csv(path))


def read_edge_list(spark: SparkSession, path: str, sep: str = "\t", weighted: bool = True) -> DataFrame:
    """Headerless integer edge list (src, dst[, weight]) as bigint; any malformed line fails the job."""
    schema = "src bigint, dst bigint" + (", weight bigint" if weighted else "")
    df = (spark.read.schema(schema).option("sep", sep).option("header", "false")
          .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))
    # A line with a missing field parses with nulls; reject it as malformed too.
    checks = [F.col(c).isNotNull() for c in df.columns]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return df.filter(F.assert_true(ok, "malformed edge line").isNull())


def read_sharded(spark: SparkSession, pattern: str, schema: str | StructType, sep: str = "\t") -> DataFrame:
    """Read every file matching ``pattern`` as one typed table.

    Quoting is off, so a quote character is data.  A field that does not parse as its
    declared type becomes null and the rest of the line is kept.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("quote", "\u0000").option("mode", "PERMISSIVE").csv(pattern))


def _feature_type(inferred: DataType) -> DataType:
    """Whole numbers as bigint, other numbers as double, anything else as its text."""
    if isinstance(inferred, (IntegerType, LongType)):
        return LongType()
    return DoubleType() if isinstance(inferred, (DoubleType, DecimalType)) else StringType()


def read_feature_table(spark: SparkSession, path: str, label: str | None = None,
                       header: bool = False, sep: str = ",") -> DataFrame:
    """Read a training file, inferring each column's type from its values.

    Whole-number columns come back as bigint, other numbers as double and the rest as
    string.  Without a header, columns are named f0, f1, ... and the last one ``label``;
    with one, ``label`` names the label column (default: the last).  The label is int.
    Inference reads the data once more, so declare a schema for very large inputs.
    """
    reader = spark.read.option("header", str(header).lower()).option("sep", sep).option("quote", '"').option("escape", '"')
    inferred = reader.option("inferSchema", "true").csv(path).schema
    kinds = StructType([StructField(f.name, _feature_type(f.dataType)) for f in inferred])
    df = reader.schema(kinds).csv(path)
    names = list(df.columns)
    label_name = label or names[-1]
    features = [c for c in names if c != label_name]
    cols = []
    for i, name in enumerate(features):
        cols.append(F.col(f"`{name}`").alias(name if header else f"f{i}"))
    cols.append(F.col(f"`{label_name}`").cast("int").alias("label"))
    return df.select(*cols)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with 1-based line numbers, in file order.

    Meant for single-file exports of bounded size; line numbers follow file name order,
    then position within the file.
    """
    lines = spark.read.text(path).withColumn("_f", F.input_file_name()) \
        .withColumn("_m", F.monotonically_increasing_id())
    from pyspark.sql import Window
    w = Window.orderBy("_f", "_m")
    return lines.select(F.row_number().over(w).cast("bigint").alias("line_no"), F.col("value").alias("line"))
