"""Column expressions for adjacency lines ``person, friend friend …``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Friend ids are separated by runs of space, tab, line feed, carriage return,
# vertical tab and form feed.
FRIEND_SPLIT_PATTERN = r"[ \t\n\r\x0B\f]+"
FRIEND_CHAR_PATTERN = r"[^ \t\n\r\x0B\f]"


def person_field(line: Column) -> Column:
    """Text before the first comma, verbatim (not trimmed)."""
    return F.substring_index(line, ",", 1)


def friends_field(line: Column) -> Column:
    """Text between the first comma and the next one (or the end of the line)."""
    return F.substring_index(F.substring_index(line, ",", 2), ",", -1)


def friend_ids(line: Column) -> Column:
    """Array of the friend ids of a line; empty pieces dropped."""
    return F.array_remove(F.split(friends_field(line), FRIEND_SPLIT_PATTERN), "")


def malformed_reason(line: Column) -> Column:
    """'no_comma', 'no_friends' or NULL for a valid adjacency line."""
    has_comma = F.instr(line, ",") > 0
    has_friend = F.regexp_like(friends_field(line), F.lit(FRIEND_CHAR_PATTERN))
    return (F.when(~has_comma, F.lit("no_comma"))
            .when(~has_friend, F.lit("no_friends")))
