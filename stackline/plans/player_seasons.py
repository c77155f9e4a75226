"""Players across section files: a wide table of their seasons, their stints with teams, and team totals against player sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackline.functions.values import parse_long
from stackline.operators.records import field, season_lines_of, section_lines_of, well_formed
from stackline.plans.sections import SECTIONS, current_sections
from stackline.plans.warehouse import append_parquet
from stackline.session import new_work_dir
from stackline.sources.tables import read_table


def _sum(section: str, field_id: str) -> Column:
    """The sum of a field over the lines of one section, values that are no whole number left out."""
    return F.sum(F.when(F.col("section") == section, parse_long(F.col("fields")[field_id])))


def player_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """One row per league, season and player link found in any section: teams, positions and summed statistics.

    Every aggregate combines on the map side, so the placeholder link costs no more than any other.
    """
    decoded = current_sections(spark, folder, SECTIONS, ids=["001", "002", "005", "008", "011", "012", "017"])
    fields, roster = F.col("fields"), F.col("section") == "all_roster"
    linked = decoded.withColumn("player_link", F.when(roster, fields["002"]).otherwise(fields["001"]))
    return linked.where(F.col("player_link") != "").groupBy("league", "season", "player_link").agg(
        F.count_distinct("team").alias("teams"),
        F.array_sort(F.collect_set(F.when(roster & (fields["008"] != ""), fields["008"]))).alias("positions"),
        _sum("all_skaters", "005").alias("games"),
        _sum("all_skaters", "012").alias("goals"),
        _sum("all_skaters", "017").alias("assists"),
        _sum("all_skaters_playoffs", "005").alias("playoff_games"),
        _sum("all_skaters_playoffs", "012").alias("playoff_goals"),
        _sum("all_skaters_playoffs", "017").alias("playoff_assists"),
        _sum("all_goalies", "008").alias("goalie_wins"),
        _sum("all_goalies", "011").alias("saves"),
    )


def player_season_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write :func:`player_seasons` as a Parquet table and read it back."""
    out, rows = new_work_dir(spark, "player_seasons"), player_seasons(spark, folder)
    append_parquet(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def player_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's unbroken runs of seasons on one team's roster; years without any roster in the league break none."""
    files = read_table(spark, folder, "section_lines").select("file_path").distinct()
    seasons = section_lines_of(files, ["all_roster"], current=False).select("league", "season").distinct()
    seasons = seasons.withColumn("place", F.row_number().over(Window.partitionBy("league").orderBy("season")))
    rosters = current_sections(spark, folder, ["all_roster"], ids=["002"])
    member = rosters.select(F.col("fields")["002"].alias("player_link"), "league", "team", "season").where("player_link != ''").distinct()
    # Within a run, the season's place in the league and in the player's own list grow alike.
    own = F.row_number().over(Window.partitionBy("player_link", "league", "team").orderBy("season"))
    runs = member.join(seasons, ["league", "season"]).withColumn("run", F.col("place") - own)
    return runs.groupBy("player_link", "league", "team", "run").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("seasons")
    ).drop("run")


def team_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Shots, goals, short-handed goals and wins of each team season, against the sums over the team's players.

    Goals leave out shootout wins, which no player scores.
    """
    players = current_sections(spark, folder, ["all_skaters", "all_goalies"], ids=["008", "010", "012", "016"])
    sums = players.groupBy("league", "season", F.col("team").alias("team_name")).agg(
        _sum("all_skaters", "010").alias("player_shots"), _sum("all_skaters", "012").alias("player_goals"),
        _sum("all_skaters", "016").alias("player_goals_sh"), _sum("all_goalies", "008").alias("player_wins"),
    )
    teams = well_formed(season_lines_of(read_table(spark, folder, "season_lines"))).select(
        "file_path", "line_no", "league", "season", field(2).alias("team_name"),
        parse_long(field(8)).alias("shots"), (parse_long(field(7)) - parse_long(field(12))).alias("goals"),
        parse_long(field(18)).alias("goals_sh"), parse_long(field(5)).alias("wins"),
    )
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("team_total"), F.col(f"player_{m}").alias("player_total"))
        for m in ("shots", "goals", "goals_sh", "wins")
    ])
    rows = teams.join(sums, ["league", "season", "team_name"], "left").select("file_path", "line_no", "team_name", F.inline(measures))
    return rows.select(
        "file_path", "line_no", "measure", "team_name", "team_total", "player_total",
        (F.col("team_total") - F.col("player_total")).alias("difference"),
    )
