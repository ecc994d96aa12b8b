"""Column expressions shared by the reports."""
from ledgerlake.functions.text import month_label, normalized_email, year_label

__all__ = [ "month_label", "normalized_email", "year_label"]
