"""Extract author and post metadata from blog file names and date tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The period-separated fields of a well-formed file name.
NAME_FIELDS = ("blog_id", "gender", "age", "topic", "sign", "extension")
UNKNOWN_TOPIC = "Unknown"

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DATE_TAG = "<date>([^<]*)</date>"
DATE = rf"\A([0-9]{{2}}),({'|'.join(MONTHS)}),((?:19|20)[0-9]{{2}})\z"


def extract_name_field(file_name: str, field: str) -> Column:
    """Return the raw value of one of :data:`NAME_FIELDS`, or null if the name is malformed."""
    fields = rf"split({file_name}, r'\.')"
    position = NAME_FIELDS.index(field)
    return F.expr(
        f"CASE WHEN size({fields}) = {len(NAME_FIELDS)} THEN {fields}[{position}] END"
    )


def extract_age(file_name: str) -> Column:
    """Return the author's age, or null if the field is not one to three digits."""
    raw_age = extract_name_field(file_name, "age")
    return F.when(raw_age.rlike(r"\A[0-9]{1,3}\z"), raw_age.cast("int"))


def extract_known_topic(file_name: str) -> Column:
    """Return the blog's topic, or null if it is unknown."""
    return F.nullif(extract_name_field(file_name, "topic"), F.lit(UNKNOWN_TOPIC))


def extract_last_date_tag(text: Column | str) -> Column:
    """Return the content of the last date tag, or null if there is none."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(DATE_TAG), 1), F.lit(-1))


def parse_date(raw_date: str) -> Column:
    """Parse a date such as ``03,May,2021``; return null for other formats and invalid dates."""
    day, month, year = (
        f"regexp_extract({raw_date}, r'{DATE}', {group})" for group in (1, 2, 3)
    )
    month_number = f"array_position(array{MONTHS}, {month})"
    return F.expr(f"try_cast(concat_ws('-', {year}, {month_number}, {day}) AS date)")
