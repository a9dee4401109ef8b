"""JSON-lines export of the history with every column present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteledger.functions.enrich import iso_text


def to_json_lines(df: DataFrame) -> DataFrame:
    """One ``json`` text per row; NULL as JSON null, NaN and infinity as strings."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = iso_text(c)
        cols.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def export_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write the JSON lines to ``folder`` as text files and return them as read back."""
    lines = to_json_lines(df)
    lines.write.mode("errorifexists").text(folder)
    return df.sparkSession.read.text(folder).withColumnRenamed("value", "json")
