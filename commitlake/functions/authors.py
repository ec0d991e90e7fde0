"""Predicates that distinguish human authors from automation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.functions.events import UNKNOWN

# Substrings of a lowercased author name or email that indicate an automated commit.
AUTOMATION_NAME_PATTERNS = ("bot", "github action")
AUTOMATION_EMAIL_PATTERNS = ("action@github.com", "github-actions@github.com")

# Login suffix of GitHub App accounts.
APP_LOGIN_SUFFIX = "[bot]"


def is_human(
    name_marks: Sequence[str] = AUTOMATION_NAME_PATTERNS,
    email_marks: Sequence[str] = AUTOMATION_EMAIL_PATTERNS,
) -> Column:
    """Return whether a commit's author name and email match none of the automation patterns.

    Patterns match as substrings, so a person named Abbott is classified as automation.
    """
    patterns = {"author_name": name_marks, "author_email": email_marks}
    matches = (
        F.lower(column).contains(pattern)
        for column in patterns
        for pattern in patterns[column]
    )
    return ~reduce(or_, matches, F.lit(False))


def is_pushed_by_app() -> Column:
    """Return whether the pushing account is a GitHub App, or null if its login is null."""
    return F.col("actor_login").endswith(APP_LOGIN_SUFFIX)


def has_known_email() -> Column:
    """Return whether the author's email is usable as an identifier (not empty or `UNKNOWN`)."""
    return ~F.col("author_email").isin(UNKNOWN, "")
