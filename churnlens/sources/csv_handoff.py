"""CSV hand-over of the mart and the alert table.

Spark writes a folder of UTF-8 part files with a header row each, replacing
what the target held.  A null is an empty field and an empty text a pair of quotes;
blanks at the edges of a text, quotes, backslashes and line breaks come back as they were.
A text may run over several lines, so each part file is read by one task.  Reading back uses the declared schema, checks the header names, fails on malformed rows and fails when the
path does not exist.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.sources.tables import InputMissing

log = logging.getLogger(__name__)

#: Quotes inside a text are doubled, so a backslash is an ordinary character.
_FORM = {"header": True, "encoding": "UTF-8", "escape": '"',
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What an empty field reads as before it becomes null; no text has this character.
_NULL = "\x01"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_FORM).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        df = (spark.read.schema(schema).options(**_FORM).option("enforceSchema", False)
              .option("mode", "FAILFAST").option("multiLine", True).option("multiLine", True).option("nullValue", _NULL).option("emptyValue", "").csv(path))
        df.schema  # resolves the path now, so a missing file fails here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise InputMissing(f"CSV not found: {path}") from exc
        raise
    return df


def hand_over(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV at ``path``, read it back with ``schema`` and log the row count."""
    write_csv(df.select(*[f.name for f in schema.fields]), path)
    back = read_csv(df.sparkSession, path, schema)
    log.info("wrote %d rows to %s", back.count(), path)
    return back
