"""Reading delivered files (CSV, tab-separated, JSON lines) with a declared schema, every text as it was written."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A quote mark is doubled inside a quoted field, and nothing else is special there; fields may hold line breaks.
QUOTED_CSV = {"header": True, "sep": ",", "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "enforceSchema": False, "mode": "FAILFAST"}
# No character but the tab and the end of the line is special; Spark turns quoting and escaping off by the character 0.
PLAIN_TSV = {"header": True, "sep": "\t", "quote": "\0", "escape": "\0", "lineSep": "\n",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "enforceSchema": False, "mode": "FAILFAST"}


def read_delivery(spark: SparkSession, path: str, source_format: str, schema: str) -> DataFrame:
    """One delivery, a file or folder of files in ``source_format`` ('csv', 'tsv' or 'json'), with the columns of ``schema``.

    ``json`` is one object per line; gzipped files are unpacked, whatever the format.  Rows that do not fit the schema
    stop the job.  An empty field of ``csv`` and ``tsv`` is null, since these formats cannot tell it from an empty text.
    """
    if source_format == "json":
        return spark.read.schema(schema).json(path, mode="FAILFAST")
    rows = spark.read.schema(schema).options(**{"csv": QUOTED_CSV, "tsv": PLAIN_TSV}[source_format]).csv(path)
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in rows.schema])


def read_deliveries(spark: SparkSession, paths: dict[str, str], schema: str) -> DataFrame:
    """All deliveries, given as format and path, in one table with their ``source_format``."""
    parts = [read_delivery(spark, path, kind, schema).select(F.lit(kind).alias("source_format"), "*") for kind, path in paths.items()]
    return functools.reduce(DataFrame.unionByName, parts)
