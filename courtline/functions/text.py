"""Text cleaning: white space, numbers scraped as text, names and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the separators
# 0x1C-0x1F, NEL, no-break space and the Unicode space separators. Written
# with \x{..} escapes so the same class works in Java regex and in RE2.
WHITESPACE = (r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
# The same characters as one string, for btrim.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")
# A plain decimal numeral, optionally signed, with an optional exponent.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Team-code aliases: box scores say PHX and BKN where ratings say PHO and BRK.
TEAM_CODE_ALIASES = {"PHX": "PHO", "BKN": "BRK"}
# Suffixes removed anywhere in an upper-cased player name, in this order.
NAME_REMOVALS = [".", " JR", " SR"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (tabs and no-break spaces included) at both ends.

    ``btrim`` with an explicit character set: no regular expression is
    evaluated, which matters on the widest text columns.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def to_number(c) -> Column:
    """Text to double: a trimmed decimal numeral parses, anything else is null."""
    s = strip_ws(col_of(c).cast("string"))
    return F.when(s.rlike(NUMERAL), s.try_cast("double"))


def to_number_or_zero(c) -> Column:
    """Like :func:`to_number`, with zero for text that is not a number."""
    return F.coalesce(to_number(c), F.lit(0.0))


def clean_player_name(c) -> Column:
    """The player key: upper case, drop every '.', ' JR', ' SR', strip the ends."""
    out = F.upper(col_of(c))
    for piece in NAME_REMOVALS:
        out = F.replace(out, F.lit(piece), F.lit(""))
    return strip_ws(out)


def alias_team_code(c) -> Column:
    """Apply the team-code aliases; other codes (and other cases) pass through."""
    c = col_of(c)
    out = None
    for raw, alias in TEAM_CODE_ALIASES.items():
        out = (F.when(c == raw, F.lit(alias)) if out is None
               else out.when(c == raw, F.lit(alias)))
    return out.otherwise(c)


def team_code_spellings(c) -> Column:
    """All codes that :func:`alias_team_code` turns into the aliased code ``c``, itself included."""
    c = col_of(c)
    return F.array_compact(F.array(c, *[F.when(c == alias, F.lit(raw)) for raw, alias in TEAM_CODE_ALIASES.items()]))
