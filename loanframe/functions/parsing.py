"""Column expressions that turn the loan book's text fields into numbers.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; each returns null for null input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanframe.schema import GOOD_STATUS

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Employment length written as a single digit of years ('1 year', '7 years').
YEARS_PATTERN = r"^[1-9] years?\z"

# A month as the book writes it: English abbreviation with initial capital, hyphen, four digits.
MONTH_YEAR_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"

# Month abbreviations in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_percent(text) -> Column:
    """'13.49%' -> 13.49: drop every '%', trim, read as a number (not divided by 100)."""
    return to_number(F.replace(_col(text), F.lit("%"), F.lit("")))


def extract_year(text) -> Column:
    """Characters 5 to 8 of a month text read as a number: 'Dec-2011' -> 2011, 'Dec-11' -> 11."""
    return to_number(F.substring(_col(text), 5, 4))


def parse_emp_length(text) -> Column:
    """'< 1 year' -> 0, 'N year(s)' -> N for one digit, '10+ years' -> 10, anything else null."""
    t = _col(text)
    return (F.when(t == "< 1 year", F.lit(0.0))
            .when(t == "10+ years", F.lit(10.0))
            .when(t.rlike(YEARS_PATTERN), F.substring(t, 1, 1).cast("double")))


def merge_category(text) -> Column:
    """Replace 'Source Verified' by 'Verified', then trim surrounding spaces."""
    return F.trim(F.replace(_col(text), F.lit("Source Verified"), F.lit("Verified")))


def net_return(total_pymnt, loan_amnt) -> Column:
    """Total payment minus amount lent, rounded to cents, halves away from zero."""
    return F.round(_col(total_pymnt) - _col(loan_amnt), 2)


def bad_loan_text(status) -> Column:
    """'false' for a fully paid loan, 'true' for any other closed status."""
    return F.when(_col(status) == GOOD_STATUS, F.lit("false")).otherwise(F.lit("true"))


def month_index(text) -> Column:
    """year * 12 + month for a well-formed 'Mon-YYYY' text, else null."""
    t = _col(text)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(t, 1, 3))
    return F.when(t.rlike(MONTH_YEAR_PATTERN),
                  F.substring(t, 5, 4).cast("int") * 12 + month.cast("int"))


def month_start(index) -> Column:
    """The first day of the month with this :func:`month_index`."""
    i = _col(index) - 1
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"), F.lit(1))


def zero_fill(c) -> Column:
    """Null and NaN become 0.0."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
