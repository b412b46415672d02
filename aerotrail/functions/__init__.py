"""Column expressions shared by the analyses."""

from aerotrail.functions.dates import date_class, days_late, flight_day, utc_date

__all__ = ["date_class", "days_late", "flight_day", "utc_date"]
