"""Possessions, ratings, league constants, player efficiency and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.text import col_of

# Weight of free-throw attempts in possession estimates.
FTA_WEIGHT = 0.44


def possessions(fga, oreb, tov, fta) -> Column:
    """Estimated possessions: FGA - OREB + TOV + 0.44 * FTA."""
    return (col_of(fga) - col_of(oreb) + col_of(tov)).cast("double") + F.lit(FTA_WEIGHT) * col_of(fta)


def per_100(points, poss) -> Column:
    """Points per 100 possessions; null when possessions are zero."""
    return F.try_divide(F.lit(100.0) * col_of(points), col_of(poss))


def league_factor(ast, ft, fg) -> Column:
    """factor = 2/3 - AST * FT / (4 * FG^2), from league averages."""
    return F.lit(2.0 / 3.0) - F.try_divide(col_of(ast) * col_of(ft), F.lit(4.0) * col_of(fg) * col_of(fg))


def value_of_possession(pts, fga, orb, tov, fta) -> Column:
    """VOP = PTS / (FGA - ORB + TOV + 0.44 * FTA), from league averages."""
    return F.try_divide(col_of(pts), possessions(fga, orb, tov, fta))


def defensive_rebound_share(trb, orb) -> Column:
    """DRBP = (TRB - ORB) / TRB, from league averages."""
    return F.try_divide(col_of(trb) - col_of(orb), col_of(trb))


def unadjusted_per(p: dict, team_ast, team_fgm, lg: dict) -> Column:
    """Unadjusted player efficiency per minute (no pace adjustment).

    ``p`` maps min, three_pm, ast, fgm, fga, ftm, fta, tov, oreb, reb, stl,
    blk and pf to the player's columns; ``lg`` maps factor, vop, drbp, ft,
    fta and pf to the season's league columns. Null when minutes are zero or
    missing, or when the team has no field goals.
    """
    p = {k: col_of(v).cast("double") for k, v in p.items()}
    lg = {k: col_of(v) for k, v in lg.items()}
    a = F.try_divide(col_of(team_ast).cast("double"), col_of(team_fgm).cast("double"))
    vop, drbp = lg["vop"], lg["drbp"]
    gain = (p["three_pm"] + F.lit(2.0 / 3.0) * p["ast"]
            + (F.lit(2.0) - lg["factor"] * a) * p["fgm"]
            + (F.lit(1.0) - a / 6.0) * p["ftm"]
            + vop * (p["stl"] + (F.lit(1.0) - drbp) * (p["reb"] - p["oreb"])
                     + drbp * (p["oreb"] + p["blk"])))
    loss = (vop * (p["tov"] + drbp * (p["fga"] - p["fgm"])
                   + F.lit(FTA_WEIGHT) * (F.lit(FTA_WEIGHT) + F.lit(0.56) * drbp) * (p["fta"] - p["ftm"]))
            + p["pf"] * F.try_divide(lg["ft"] - F.lit(FTA_WEIGHT) * lg["fta"] * vop, lg["pf"]))
    return F.try_divide(gain - loss, p["min"])


def huber(e, delta: float = 1.0) -> Column:
    """Huber loss of an error: e^2/2 inside |e| <= delta, else delta*(|e| - delta/2)."""
    e = col_of(e)
    return F.when(F.abs(e) <= delta, e * e / 2.0).otherwise(F.lit(delta) * (F.abs(e) - delta / 2.0))
