"""Text keys used to group sales lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_email(email: str | Column = "email") -> Column:
    """Email with surrounding white space removed and lower-cased; NULL stays NULL."""
    email = F.col(email) if isinstance(email, str) else email
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def year_label(date: str | Column = "order_date") -> Column:
    """Calendar year as unpadded decimal text, e.g. '2020'."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date).cast("string")


def month_label(date: str | Column = "order_date") -> Column:
    """Calendar month as 'yyyy-MM' text."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "yyyy-MM")
