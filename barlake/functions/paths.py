"""Names derived from landed object paths of the form ``bucket/folder/file``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDER_DATE_FORMAT = "yyyy_MM_dd"
_DATE_IN_NAME = r"(\d{4}_\d{2}_\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_of(path: Column | str) -> Column:
    """The folder: the second segment of the path, NULL if there is none."""
    p = _col(path)
    return F.when(p.contains("/"), F.substring_index(F.substring_index(p, "/", 2), "/", -1))


def is_csv(path: Column | str) -> Column:
    """True when the file name ends in ``.csv`` (case-sensitive)."""
    return _col(path).endswith(".csv")


def file_name(path: Column | str) -> Column:
    """The last segment of the path."""
    return F.substring_index(_col(path), "/", -1)


def ticker_of(path: Column | str) -> Column:
    """The file name without ``.csv``; NULL when the name does not end in ``.csv``.

    The name is kept exactly: case, spaces and symbols such as ``&`` and ``+``.
    """
    name = file_name(path)
    return F.when(is_csv(path), name.substr(F.lit(1), F.length(name) - 4))


def folder_date(name: Column | str, anchored: bool = True) -> Column:
    """The date a batch folder name carries, or NULL.

    ``anchored=True`` reads a ``YYYY_MM_DD`` that ends the name (the loader's
    rule); ``anchored=False`` reads the first ``YYYY_MM_DD`` anywhere in the
    name (the scheduler's rule). An impossible date such as ``2025_02_30``
    gives NULL.
    """
    n = _col(name)
    if anchored:
        text = F.right(n, F.lit(10))
        return F.when(text.rlike(r"^\d{4}_\d{2}_\d{2}$"), F.try_to_date(text, FOLDER_DATE_FORMAT))
    text = F.regexp_extract(n, _DATE_IN_NAME, 1)
    return F.when(text != "", F.try_to_date(text, FOLDER_DATE_FORMAT))
