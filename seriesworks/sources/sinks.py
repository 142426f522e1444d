"""File outputs for dashboard tools: CSV with header, replaced on every export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType


# Fields keep their outer spaces, and quotes are doubled, as other CSV tools expect.
FORMAT = {"header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Replace the CSV file set at ``path``; a header row, missing values as empty fields.

    Empty text is written quoted (``""``) so that it reads back as empty text, not as missing.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order hold the rows in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**FORMAT, nullValue="").csv(path)


# Null marker for reading back: unquoted empty fields are missing values, while a
# quoted empty field ("") must stay empty text, so the marker must never match "".
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file set written by :func:`write_csv` back with its schema."""
    return (spark.read.schema(schema).options(**FORMAT, nullValue=_READ_NULL, emptyValue="", multiLine="true")
            .csv(path))


def to_display(df: DataFrame) -> DataFrame:
    """Every cell as text: dates as ``yyyy-mm-dd``, missing cells as empty strings."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        text = F.date_format(c, "yyyy-MM-dd") if isinstance(field.dataType, DateType) else c.cast(StringType())
        cols.append(F.coalesce(text, F.lit("")).alias(field.name))
    return df.select(*cols)


def publish_outputs(outputs: dict[str, DataFrame], root: str, order_by: dict[str, list] | None = None) -> dict[str, str]:
    """Publish named display tables under ``root``, each replacing its earlier version.

    Each output is written as text cells with a header row of column names.
    Returns the folder of each output.
    """
    paths = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        keys = (order_by or {}).get(name)
        shown = to_display(df.orderBy(*keys) if keys else df)
        shown.write.mode("overwrite").options(**FORMAT).csv(path)
        paths[name] = path
    return paths
