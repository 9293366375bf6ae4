"""Spelling keys for item names and warehouse ids.

Spark has no built-in Unicode normalisation, so names with characters beyond
ASCII go through a vectorised (Arrow-batched) pandas UDF. All other names, and
all warehouse ids, are handled by built-in functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _item_key_text(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()


def _warehouse_key_text(warehouse_id: str) -> str:
    return warehouse_id.strip().lower()


@F.pandas_udf(T.StringType())
def _item_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_item_key_text, na_action="ignore")


# The characters that Python and Unicode count as white space.
_WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _stripped_lower(column: Column) -> Column:
    return F.lower(F.btrim(column, F.lit(_WHITE_SPACE)))


def item_key(column: str | Column = "item_name") -> Column:
    """Item name composed to Unicode NFC, stripped of outer white space and
    lower-cased; null stays null."""
    name = F.col(column) if isinstance(column, str) else column
    plain = F.octet_length(name) == F.char_length(name)
    return F.coalesce(F.when(plain, _stripped_lower(name)), _item_key_udf(F.when(~plain, name)))


def warehouse_key(column: str | Column = "warehouse_id") -> Column:
    """Warehouse id stripped of outer white space and lower-cased; leading
    zeros are kept, so ``00007`` and ``7`` stay apart."""
    return _stripped_lower(F.col(column) if isinstance(column, str) else column)


def item_key_python(name: str | None) -> str | None:
    """The same key as :func:`item_key`, for plain Python values."""
    return None if name is None else _item_key_text(name)


def warehouse_key_python(warehouse_id: str | None) -> str | None:
    """The same key as :func:`warehouse_key`, for plain Python values."""
    return None if warehouse_id is None else _warehouse_key_text(warehouse_id)
