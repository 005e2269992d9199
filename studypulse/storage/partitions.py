"""Encode and decode partition values for use in folder names.

Spark writes non-ASCII characters to paths unescaped, which fails on a machine with an ASCII locale.
Values containing non-ASCII characters or a percent sign are therefore stored URL-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from urllib.parse import quote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that Spark itself percent-encodes in partition folder names.
_ESCAPED_BY_SPARK = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def encode_partitions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """URL-encode string values in ``columns`` that contain non-ASCII characters or a percent sign."""

    def encode(col: Column) -> Column:
        needs_encoding = (F.octet_length(col) > F.length(col)) | col.contains("%")
        return F.when(needs_encoding, F.url_encode(col)).otherwise(col)

    return _map_string_columns(df, columns, encode)


def decode_partitions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode partition values encoded by ``encode_partitions``."""
    return _map_string_columns(
        df,
        columns,
        lambda col: F.when(col.contains("%"), F.url_decode(col)).otherwise(col),
    )


def partition_folder(column: str, value: str) -> str:
    """Return the escaped ``column=value`` folder name for a partition."""
    if not value.isascii() or "%" in value:
        value = quote_plus(value, safe="*").replace("~", "%7E")
    return f"{column}=" + _ESCAPED_BY_SPARK.sub(
        lambda match: f"%{ord(match.group()):02X}", value
    )


def _map_string_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        name
        for name, type_name in df.dtypes
        if name in columns and type_name == "string"
    ]
    return df.withColumns({name: transform(F.col(name)) for name in string_cols})
