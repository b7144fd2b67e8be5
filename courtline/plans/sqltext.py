"""DuckDB spellings of the column functions, for the reference SQL of the jobs.

Each helper returns SQL text equal in meaning to the Spark expression of the
same name in :mod:`courtline.functions`.
"""

from courtline.functions.text import NUMERAL, WHITESPACE


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def number(e: str) -> str:
    s = strip(f"CAST({e} AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({s}, '{NUMERAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def number_or_zero(e: str) -> str:
    return f"coalesce({number(e)}, 0.0)"


def box_date(e: str) -> str:
    return f"CAST(try_strptime({strip(e)}, '%m/%d/%Y') AS DATE)"


def season(d: str) -> str:
    return f"CAST(year({d}) + CASE WHEN month({d}) > 8 THEN 1 ELSE 0 END AS INTEGER)"


def odds_date(season_col: str, mmdd: str) -> str:
    m, d = f"({mmdd} // 100)", f"({mmdd} % 100)"
    y = f"({season_col} - CASE WHEN {m} >= 10 THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN {mmdd} >= 0 AND {d} >= 1 THEN CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), "
            f"'%Y-%m-%d') AS DATE) END)")


def player_key(e: str) -> str:
    return strip(f"replace(replace(replace(upper({e}), '.', ''), ' JR', ''), ' SR', '')")


def alias_code(e: str) -> str:
    return f"(CASE WHEN {e} = 'PHX' THEN 'PHO' WHEN {e} = 'BKN' THEN 'BRK' ELSE {e} END)"


def game_id(d: str, a: str, b: str) -> str:
    return (f"(CASE WHEN {d} IS NOT NULL AND {a} IS NOT NULL AND {b} IS NOT NULL THEN "
            f"strftime({d}, '%Y-%m-%d') || '_' || least({a}, {b}) || '_' || greatest({a}, {b}) END)")


def match_up_cols(m: str) -> str:
    """team, opponent and location of a match-up column (all null when malformed)."""
    at1, at2 = strip(f"split_part({m}, ' @ ', 1)"), strip(f"split_part({m}, ' @ ', 2)")
    vs1, vs2 = strip(f"split_part({m}, ' vs. ', 1)"), strip(f"split_part({m}, ' vs. ', 2)")
    at_ok = f"(contains({m}, ' @ ') AND {at1} <> '' AND {at2} <> '')"
    vs_ok = f"(contains({m}, ' vs. ') AND {vs1} <> '' AND {vs2} <> '')"
    return (f"CASE WHEN {at_ok} THEN {at1} WHEN {vs_ok} THEN {vs1} END AS team, "
            f"CASE WHEN {at_ok} THEN {at2} WHEN {vs_ok} THEN {vs2} END AS opponent, "
            f"CASE WHEN {at_ok} THEN 'V' WHEN {vs_ok} THEN 'H' END AS location")
