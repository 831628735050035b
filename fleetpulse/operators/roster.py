"""Roster: which fleets the report covers and how they are named."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import FLEET_NAME_PREFIX
from fleetpulse.functions.text import is_ascii_digits, remove_ws, strip_prefix, strip_ws


def roster_fleets(roster_raw: DataFrame, label: str = "GROUPA", prefix: str = FLEET_NAME_PREFIX) -> DataFrame:
    """Resolves raw roster records to one row per fleet: ``company_id, fleet_name``.

    A record qualifies when it has a group, its id (outer white space
    stripped) is ASCII digits only, and its group, upper-cased with all white
    space removed, equals ``label``. The display name drops the leading
    ``prefix`` and outer white space, falling back to ``#`` plus the id text.
    When a fleet is listed again, the qualifying record with the greatest
    ``line_no`` wins; records of other groups never remove a fleet.
    Malformed records are skipped silently.
    """
    id_text = strip_ws(F.col("raw_id"))
    qualifies = (
        F.col("raw_group").isNotNull()
        & is_ascii_digits(id_text)
        & (F.upper(remove_ws(F.col("raw_group"))) == F.lit(label))
    )
    name = strip_ws(strip_prefix(F.coalesce(F.col("raw_name"), F.lit("")), prefix))
    resolved = (
        roster_raw.filter(qualifies)
        .select(
            "line_no",
            id_text.try_cast("long").alias("company_id"),
            F.coalesce(F.nullif(name, F.lit("")), F.concat(F.lit("#"), id_text)).alias("fleet_name"),
        )
        .filter(F.col("company_id").isNotNull())
    )
    return resolved.groupBy("company_id").agg(F.max_by("fleet_name", "line_no").alias("fleet_name"))


def in_roster(df: DataFrame, fleets: DataFrame, key: str = "company_id") -> DataFrame:
    """Keeps rows whose ``key`` is a roster fleet (semi join; ``fleets`` is small)."""
    ids = fleets.select(F.col("company_id").alias("__fleet_id"))
    return df.join(ids, F.col(key) == F.col("__fleet_id"), "left_semi")


def roster_diff(old_fleets: DataFrame, new_fleets: DataFrame) -> DataFrame:
    """Fleets added, removed or renamed between two resolved rosters."""
    o = old_fleets.select("company_id", F.col("fleet_name").alias("old_name"), F.lit(True).alias("in_old"))
    n = new_fleets.select("company_id", F.col("fleet_name").alias("new_name"), F.lit(True).alias("in_new"))
    both = o.join(n, "company_id", "full")
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
    )
    return both.select("company_id", change.alias("change"), "old_name", "new_name").filter(F.col("change").isNotNull())
