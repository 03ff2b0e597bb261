"""Decoding captured response bytes.

The charset rule: no content type gives '', a content type mentioning utf-8 (any case)
is UTF-8, anything else is EUC-KR.  Each invalid byte becomes a U+FFFD, so a character
of which two bytes are left gives two, and decoding never fails.  Spark's built-in ``decode`` rejects EUC-KR and raises on bad input unless
legacy session settings are changed, so this is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


def decode_bytes(content, content_type) -> str | None:
    if content is None:
        return None
    if content_type is None:
        return ""
    charset = "utf-8" if "utf-8" in content_type.lower() else "euc-kr"
    # Registered here, since worker processes get this function without its module's start.
    codecs.register_error("replace_each_byte", replace_each_byte)
    return bytes(content).decode(charset, errors="replace_each_byte")


def _decode_series(content: pd.Series, content_type: pd.Series) -> pd.Series:
    return pd.Series([decode_bytes(c, t) for c, t in zip(content, content_type)], dtype=object)


def decode_response(content, content_type):
    """Column of decoded text for binary ``content`` and string ``content_type``."""
    from pagemill.functions.shipping import ship_worker_modules
    ship_worker_modules()
    return F.pandas_udf(_decode_series, T.StringType())(content, content_type)
