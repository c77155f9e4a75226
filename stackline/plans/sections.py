"""Team section files: scans, typing, rosters, joins and audits.

Section files are ``<league>/<team>-<season>-<section>.mpac`` for the sections
``all_skaters``, ``all_skaters_playoffs``, ``all_goalies``,
``all_goalies_playoffs`` and ``all_roster``.  The section map
(``specs/team_file_formatting.json``) names their ids: the n-th name is id n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackline.functions.framing import MPAC, OK
from stackline.functions.paths import section_file_parts
from stackline.functions.values import DECIMAL_PATTERN, INT_PATTERN, blank_to_null, is_bad, parse_as, parse_int
from stackline.operators.conform import conform
from stackline.operators.records import field, season_lines_of, section_lines_of, well_formed, with_frame
from stackline.plans.warehouse import stage_by
from stackline.session import new_work_dir
from stackline.sources.committed import CommittedTables
from stackline.sources.specs import SpecColumn, load_spec, spec_columns
from stackline.sources.tables import read_table

SECTION_MAP = "specs/team_file_formatting.json"
SECTIONS = ["all_skaters", "all_skaters_playoffs", "all_goalies", "all_goalies_playoffs", "all_roster"]
STAT_SECTIONS = SECTIONS[:4]
PATH_COLUMNS = ["league", "team", "season"]

# Column types of the section tables, by name; every other column is an int.
STRING_COLUMNS = {
    "player.link", "player.name", "pos", "time_on_ice_avg", "tim_on_ice_avg", "birth_date", "height",
    "country", "shoots_and_catches", "years_experience",
}
FLOAT_COLUMNS = {"shot_pct", "ps", "dps", "ops", "faceoff_percentage", "save_pct", "goals_against_avg"}

ROSTER_FIELDS = [
    ("player_name", "string"), ("player_link", "string"), ("birth_date", "string"), ("age", "int"),
    ("weight", "int"), ("height", "string"), ("country", "string"), ("pos", "string"), ("number", "int"),
    ("shoots_and_catches", "string"), ("years_experience", "string"),
]


def column_type(name: str) -> str:
    if name in STRING_COLUMNS:
        return "string"
    if name in FLOAT_COLUMNS:
        return "float"
    return "int"


def current_sections(spark: SparkSession, folder: str, sections: list[str], ids: list[str] | None = None) -> DataFrame:
    """Well-formed lines of the newest delivery of each file of ``sections`` (field maps hold only ``ids``)."""
    return well_formed(section_lines_of(read_table(spark, folder, "section_lines"), sections), ids=ids)


def _typed(text: Column, data_type: str) -> Column:
    return parse_as(blank_to_null(text), data_type)


def stacked_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every section line (all deliveries and repeats) decoded in the default dialect."""
    lines = read_table(spark, folder, "section_lines")
    return well_formed(lines, MPAC).select("file_path", "file_mtime", "line_no", "fields")


# League, team, season and section of every section file, in DuckDB SQL over the input tables as views.
FILE_NAME_PARAMS_SQL = r"""
SELECT file_path,
       regexp_extract(file_path, '^([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)$', 1) AS league,
       regexp_extract(file_path, '^([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)$', 2) AS team,
       CAST(regexp_extract(file_path, '^([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)$', 3) AS INTEGER) AS season,
       regexp_extract(file_path, '^([^/]*)/(.*)-([0-9]{4})-([^-/]*)\.([A-Za-z]+)$', 4) AS section
FROM (SELECT DISTINCT file_path FROM section_lines)
"""


def file_name_params(spark: SparkSession, folder: str) -> DataFrame:
    """League, team, season and section of every distinct section file, from its name."""
    paths = read_table(spark, folder, "section_lines").select("file_path").distinct()
    parts = section_file_parts(F.col("file_path"))
    return paths.select("file_path", *[parts[k].alias(k) for k in ("league", "team", "season", "section")])


def section_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per section and mapped id: present, empty and absent counts and the narrowest type of the values."""
    maps = spec_columns(read_table(spark, folder, "layout_specs").where(F.col("spec_path") == SECTION_MAP))
    # No field has the id '': it stands for the line itself, so its count is that of the section's lines.
    fields = F.map_concat(F.create_map(F.lit(""), F.lit("")), F.col("fields"))
    value = F.col("value")
    counts = current_sections(spark, folder, SECTIONS).select("section", F.explode(fields).alias("field_id", "value")).groupBy("section", "field_id").agg(
        F.count_if(value != "").alias("present"),
        F.count_if(value == "").alias("empty"),
        F.bool_and(F.when(value != "", value.rlike(INT_PATTERN))).alias("all_int"),
        F.bool_and(F.when(value != "", value.rlike(DECIMAL_PATTERN))).alias("all_float"),
    )
    cell = F.struct("present", "empty", "all_int", "all_float")
    by_id = counts.groupBy("section").agg(F.map_from_entries(F.collect_list(F.struct("field_id", cell))).alias("cells"))
    found = F.col("cells")[F.col("field_id")]
    out = maps.select("section", F.col("source").alias("field_id"), "name").join(by_id, "section", "left").select(
        "section", "field_id", "name", F.col("cells")[""]["empty"].alias("lines"), *[found[k].alias(k) for k in ("present", "empty", "all_int", "all_float")]
    )
    inferred = (
        F.when(F.coalesce("present", F.lit(0)) == 0, F.lit(None).cast("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_float"), F.lit("float"))
        .otherwise(F.lit("string"))
    )
    return out.select(
        "section", "field_id", "name",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
        (F.coalesce("lines", F.lit(0)) - F.coalesce("present", F.lit(0)) - F.coalesce("empty", F.lit(0))).cast("bigint").alias("absent"),
        inferred.alias("inferred_type"),
    )


def section_table_columns(spark: SparkSession, folder: str) -> dict[str, list[tuple[str, str, str]]]:
    """Per section: (field id, column name with dots as underscores, type) in map order."""
    spec = load_spec(spark, folder, SECTION_MAP)
    out: dict[str, list[tuple[str, str, str]]] = {}
    for c in spec.columns:
        out.setdefault(c.section, []).append((c.source, c.name.replace(".", "_"), column_type(c.name)))
    return out


def judged_section(decoded_all: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Typed section rows plus ``reject`` (``malformed`` or ``bad_number``) for every current line."""
    spec_cols = [SpecColumn(section="", position=i, name=name, data_type=t, nullable=True,
                            source_kind="field_id", source=fid)
                 for i, (fid, name, t) in enumerate(columns, 1)]
    keep = ["file_path", "line_no", "file_mtime", "league", "team", "season", "frame"]
    judged = conform(decoded_all, spec_cols, strict=False, keep=keep)
    reject = F.when(F.col("frame.status") != OK, F.lit("malformed")).otherwise(F.col("reject"))
    return judged.select(*keep[:-1], *[name for _fid, name, _t in columns], reject.alias("reject"))


class SectionWarehouse:
    """One typed table per section, partitioned by season, with refused lines and their reason in partitions of their own.

    A load adds the deliveries that are newer than those held.  Reading keeps the rows of each file's newest delivery,
    so that delivery replaces the file's earlier rows and refused lines, even if all its lines are refused.
    After ``most_loads`` loads the tables are compacted, so that reading never goes through more of them.
    """

    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, list[tuple[str, str, str]]], most_loads: int = 50):
        self._tables, self._layouts, self._most_loads = CommittedTables(spark, root), layouts, most_loads

    def load(self, lines: DataFrame) -> None:
        lines, held = section_lines_of(lines, SECTIONS), self._newest()
        if held is not None:
            held = held.withColumnRenamed("file_mtime", "held")
            lines = lines.join(held, "file_path", "left").where(F.col("held").isNull() | (F.col("file_mtime") > F.col("held"))).drop("held")
        # Each section reads and decodes only its own lines.  Their text is far smaller than their decoded fields.
        staged = stage_by(lines.sparkSession, lines, "section", new_work_dir(lines.sparkSession, "section_lines"), len(SECTIONS))
        tables = {"files": staged.select("file_path", "file_mtime").distinct()}
        for section in SECTIONS:
            own = with_frame(staged.where(F.col("section") == section)).withColumn("fields", F.col("frame.fields"))
            tables[section] = judged_section(own, self._layouts[section]).withColumn("refused", F.col("reject").isNotNull())
        self._tables.commit(tables, partition_by=["refused", "season"])
        if self._tables.depth() > self._most_loads:
            self.compact()

    def compact(self) -> None:
        """Write the rows of each file's newest delivery anew, as the one commit that reading starts from.

        Until that commit is listed, readers see the earlier ones; a run that stops before changes nothing.  The files of
        earlier commits stay, for readers that have begun with them.
        """
        tables = {"files": self._newest()} | {section: self._current(section) for section in SECTIONS}
        self._tables.commit(tables, base=True, partition_by=["refused", "season"])

    def _newest(self) -> DataFrame | None:
        files = self._tables.read("files")
        return None if files is None else files.groupBy("file_path").agg(F.max("file_mtime").alias("file_mtime"))

    def _current(self, section: str) -> DataFrame:
        delivery, rows = ["file_path", "file_mtime"], self._tables.read(section).drop("version")
        if self._tables.depth() == 1:
            # A load adds one delivery of a file at most, so a single one has nothing to replace.
            return rows.select(*delivery, *(c for c in rows.columns if c not in delivery))
        return rows.join(self._newest(), delivery, "left_semi")

    def read(self, section: str) -> DataFrame:
        """The accepted rows of a section."""
        return self._current(section).where(~F.col("refused")).drop("refused", "reject")

    def quarantine(self) -> DataFrame:
        """The refused lines of all sections, with the reason."""
        return self._all("file_path", "line_no", "file_mtime", "season", "reject").where(F.col("refused")).drop("refused")

    def summary(self) -> DataFrame:
        """Rows written and lines quarantined per section and season."""
        return self._all("season").groupBy("section", "season").agg(
            F.count_if(~F.col("refused")).alias("rows_written"), F.count_if("refused").alias("lines_quarantined")
        )

    def _all(self, *columns: str) -> DataFrame:
        out = None
        for section in SECTIONS:
            own = self._current(section).select(F.lit(section).alias("section"), "refused", *columns)
            out = own if out is None else out.unionByName(own)
        return out


def section_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every section into its own typed table; summarise rows written and lines quarantined."""
    warehouse = SectionWarehouse(spark, new_work_dir(spark, "section_warehouse"), section_table_columns(spark, folder))
    warehouse.load(read_table(spark, folder, "section_lines"))
    return warehouse.summary()


def roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roster lines (ids 1-11); a bad age, weight or number drops the line."""
    decoded = current_sections(spark, folder, ["all_roster"])
    typed = [_typed(F.col("fields")[f"{i:03d}"], t).alias(n) for i, (n, t) in enumerate(ROSTER_FIELDS, 1)]
    bad = F.lit(False)
    for i, (_n, t) in enumerate(ROSTER_FIELDS, 1):
        bad = bad | is_bad(F.col("fields")[f"{i:03d}"], t)
    return decoded.where(~bad).select("file_path", "line_no", *PATH_COLUMNS, *typed)


def roster_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Roster lines with repeats inside one file removed, keeping the smallest line number.

    The grouping is a partial aggregate, so a file that repeats one line many
    times is collapsed before the shuffle.
    """
    names = [n for n, _t in ROSTER_FIELDS]
    return (
        roster_lines(spark, folder)
        .groupBy("file_path", *PATH_COLUMNS, *names)
        .agg(F.min("line_no").alias("line_no"))
        .select("file_path", "line_no", *PATH_COLUMNS, *names)
    )


def roster_profile_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Roster birth dates, heights, experience and handedness parsed from their text forms."""
    decoded = current_sections(spark, folder, ["all_roster"], ids=["002", "003", "006", "010", "011"])
    f = F.col("fields")
    birth, height, hand, exp = f["003"], f["006"], f["010"], f["011"]
    date_ok = birth.rlike(r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}\z")
    height_pat = r"^([0-9]+)-([0-9]+)\z"
    hand_pat = r"^([^/\s]*)/([^/\s]*)\z"

    def side(i: int) -> Column:
        s = F.regexp_extract(hand, hand_pat, i)
        return F.when(hand.rlike(hand_pat) & (s != "-") & (s != ""), s)

    return decoded.select(
        "file_path", "line_no",
        f["002"].alias("player_link"),
        F.when(date_ok, F.try_to_date(birth, "MMMM d, yyyy")).alias("birth_date"),
        F.when(height.rlike(height_pat),
               F.try_add(F.try_multiply(parse_int(F.regexp_extract(height, height_pat, 1)), F.lit(12)),
                         parse_int(F.regexp_extract(height, height_pat, 2)))).cast("int").alias("height_in"),
        F.when(exp == "R", F.lit(0)).otherwise(F.when(exp.rlike(r"^[0-9]+\z"), exp.try_cast("int"))).alias("experience"),
        side(1).alias("shoots"),
        side(2).alias("catches"),
    )


def skater_roster_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each regular-season skater line with its roster entries for the same league, team, season and link.

    A link repeated on both sides (the ``unlisted01`` placeholder) gives every
    pair, as an equi-join does; AQE splits a skewed join key across tasks.
    """
    decoded = current_sections(spark, folder, ["all_skaters"], ids=["001", "012", "017"])
    f = F.col("fields")
    goals_bad = is_bad(f["012"], "int") | is_bad(f["017"], "int")
    skaters = decoded.where(~goals_bad).select(
        "file_path", "line_no", *PATH_COLUMNS, f["001"].alias("player_link"),
        _typed(f["012"], "int").alias("goals"), _typed(f["017"], "int").alias("assists"),
    )
    roster = roster_dedup(spark, folder).select(
        *PATH_COLUMNS, "player_link", F.col("line_no").alias("roster_line_no"), "birth_date", "country", "number"
    )
    joined = skaters.join(roster, [*PATH_COLUMNS, "player_link"], "left")
    return joined.select(
        "file_path", "line_no", "roster_line_no", *PATH_COLUMNS, "player_link", "goals", "assists",
        "birth_date", "country", "number",
    )


def unmatched_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics lines whose player has no roster line for the same league, team and season."""
    stats = current_sections(spark, folder, STAT_SECTIONS, ids=["001"]).select(
        "file_path", "line_no", "section", *PATH_COLUMNS, F.col("fields")["001"].alias("player_link")
    )
    roster = (
        current_sections(spark, folder, ["all_roster"], ids=["002"])
        .select(*PATH_COLUMNS, F.col("fields")["002"].alias("player_link"))
        .where(F.col("player_link").isNotNull())
        .distinct()
    )
    return stats.join(roster, [*PATH_COLUMNS, "player_link"], "left_anti").select(
        "file_path", "line_no", "section", *PATH_COLUMNS, "player_link"
    )


SKATER_CHECK_IDS = {
    "points": "009", "shots": "010", "goals": "012", "goals_ev": "013", "goals_pp": "014", "goals_gw": "015",
    "goals_sh": "016", "assists": "017", "assists_ev": "018", "assists_pp": "019", "assists_sh": "020",
}


def skater_invariant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Skater lines that break a scoring identity or the shot-percentage rule, one row per failed check."""
    decoded = current_sections(
        spark, folder, ["all_skaters", "all_skaters_playoffs"], ids=[*SKATER_CHECK_IDS.values(), "011"]
    )
    f = F.col("fields")
    bad = F.lit(False)
    for fid in SKATER_CHECK_IDS.values():
        bad = bad | is_bad(f[fid], "int")
    # Sums of ints can pass 32 bits.
    v = {name: _typed(f[fid], "int").cast("long") for name, fid in SKATER_CHECK_IDS.items()}
    pct_missing = blank_to_null(f["011"]).isNull()
    checks = {
        "points_sum": v["points"] != v["goals"] + v["assists"],
        "goals_split": v["goals"] != v["goals_ev"] + v["goals_pp"] + v["goals_sh"],
        "assists_split": v["assists"] != v["assists_ev"] + v["assists_pp"] + v["assists_sh"],
        "shot_pct_presence": pct_missing != (v["shots"] == 0),
    }
    failed = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return decoded.where(~bad).select("file_path", "line_no", F.explode(failed).alias("check_name"))


def goalie_invariant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Goalie lines whose shots against differ from saves plus goals against."""
    decoded = current_sections(spark, folder, ["all_goalies", "all_goalies_playoffs"], ids=["011", "014", "015"])
    f = F.col("fields")
    typed = decoded.select(
        "file_path", "line_no",
        parse_int(f["011"]).alias("saves"),
        parse_int(f["014"]).alias("shots_against"),
        parse_int(f["015"]).alias("goals_against"),
    ).dropna(subset=["saves", "shots_against", "goals_against"])
    return typed.where(F.col("shots_against") != F.col("saves").cast("long") + F.col("goals_against"))


def team_name_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Teams named in a league-season's season file but without section files, and the reverse."""
    seasons = well_formed(season_lines_of(read_table(spark, folder, "season_lines")))
    season_side = seasons.select("league", "season", field(2).alias("team")).where(F.col("team").isNotNull()).distinct()
    parts = section_file_parts(F.col("file_path"))
    section_side = (
        read_table(spark, folder, "section_lines").select("file_path").distinct()
        .select(parts["league"].alias("league"), parts["season"].alias("season"), parts["team"].alias("team"))
        .where(F.col("team").isNotNull())
        .distinct()
    )
    a = season_side.withColumn("in_season", F.lit(True))
    b = section_side.withColumn("in_sections", F.lit(True))
    both = a.join(b, ["league", "season", "team"], "full")
    side = F.when(F.col("in_sections").isNull(), F.lit("season_only")).when(
        F.col("in_season").isNull(), F.lit("sections_only")
    )
    return both.select("league", "season", "team", side.alias("side")).where(F.col("side").isNotNull())
