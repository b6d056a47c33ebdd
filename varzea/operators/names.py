"""Misspelt team names and the team that is meant.

Two spellings that are one slip apart (a character left out, added, replaced or
swapped with its neighbour) become equal when at most one character is left out of
each. Names and spellings therefore meet in an equi-join on these shortened forms;
no spelling is compared with all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(text: str) -> str:
    """SQL for ``text`` in lower case and every form of it with one character left out."""
    low = f"lower({text})"
    return (f"array_distinct(concat(array({low}), if(char_length({low}) > 1, transform(sequence(1, char_length({low})), "
            f"i -> concat(substring({low}, 1, i - 1), substring({low}, i + 1))), array())))")


def link_names(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """(spelling, team): for each distinct ``spellings.spelling`` the closest of ``names.team``, or null if none is near.

    Upper and lower case don't count. Fewer slips win (swapped neighbours are one slip), then the
    same length, then the same first letter, then the smaller name.
    """
    known = names.select("team").where("team is not null").distinct().select("team", F.explode(F.expr(_shortened("team"))).alias("form"))
    asked = spellings.select("spelling").distinct()
    found = asked.select("spelling", F.explode(F.expr(_shortened("spelling"))).alias("form")).join(known, "form").select(
        "spelling", "team").distinct()
    slips = F.expr("""if(array_sort(split(lower(spelling), '')) = array_sort(split(lower(team), ''))
                         and levenshtein(lower(spelling), lower(team)) = 2, 1, levenshtein(lower(spelling), lower(team)))""")
    rank = F.struct(slips, F.abs(F.char_length("spelling") - F.char_length("team")),
                    F.expr("lower(left(spelling, 1)) != lower(left(team, 1))"), "team")
    best = found.groupBy("spelling").agg(F.min_by("team", rank).alias("team"))
    return asked.join(best, "spelling", "left")


def known_teams(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """(team): the distinct home and away names of both feeds, cut at the first newline and trimmed."""
    sides = [feed.select(F.explode(F.array("time_casa", "time_visitante")).alias("team")) for feed in (results, calendar)]
    return sides[0].union(sides[1]).select(F.trim(F.substring_index("team", "\n", 1)).alias("team")).where("team is not null").distinct()
