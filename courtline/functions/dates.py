"""Game dates and season labels.

A season is labelled by the year it ends in and runs from October to April.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import col_of, strip_ws

# Box-score dates are month/day/year without zero padding.
BOX_DATE_FORMAT = "M/d/yyyy"
# Odds dates are MMDD numbers; months from this one on belong to the
# calendar year before the season's label.
ODDS_FIRST_MONTH_OF_SEASON = 10
# Games after this month count toward the next season's label.
LAST_MONTH_OF_SEASON_YEAR = 8


def parse_game_date(c) -> Column:
    """Month/day/year text to a date; null when it does not parse."""
    return F.try_to_date(strip_ws(col_of(c)), BOX_DATE_FORMAT)


def season_of(d) -> Column:
    """The season of a date: its year, plus one after August."""
    d = col_of(d)
    return (F.year(d) + (F.month(d) > LAST_MONTH_OF_SEASON_YEAR).cast("int")).cast("int")


def odds_game_date(season, mmdd) -> Column:
    """Calendar date of an odds row's MMDD number within the file's season.

    October to December fall in the year before the season label, other
    months in the label's year. Null when month and day form no valid date.
    """
    season, mmdd = col_of(season), col_of(mmdd)
    month = F.floor(mmdd / 100).cast("int")
    day = (mmdd % 100).cast("int")
    year = season - (month >= ODDS_FIRST_MONTH_OF_SEASON).cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when((mmdd >= 0) & (day >= 1), F.try_to_date(text, "yyyy-MM-dd"))


def season_from_label(label) -> Column:
    """'2022-23' to 2023: the two digits after the hyphen plus 2000, else null."""
    part = F.split_part(col_of(label), F.lit("-"), F.lit(2))
    return F.when(part.rlike("^[0-9]{2}$"), part.cast("int") + 2000)
