"""Three weeks of sample (date, time, cups, revenue) rows for one store, and the as-of date for their refresh."""

from datetime import date

AS_OF = date(2026, 2, 18)
SHEET = [
    ("2026/02/02", "11:00", 10, 500),
    ("2026/02/02", "12:00", 20, 1000),
    ("2026/02/02", "13:00", 0, 0),
    ("2026/02/09", "11:00", 11, 505),
    ("2026/02/09", "12:00", 23, 1103),
    ("2026/02/09", "13:00", 6, 300),
    ("2026/02/14", "12:00", 30, 1800),
    ("2026/02/16", "11:00", 18, 900),
    ("2026/02/16", "12:00", 18, 850),
    ("2026/02/17", "13:00", 4, 200),
]
