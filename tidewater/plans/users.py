"""User-preference log (``user_settings``: line_no, JSON text per line).

Lines are parsed once into Variant and read by typed paths, so a missing level,
a JSON null, a wrong type or a broken line all give null instead of failing,
and text is kept exactly (case, spaces, non-ASCII).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import clean, nested, profile
from tidewater.plans.tables import load
from tidewater.session import observing_session, run_location, table_location
from tidewater.sources.files import json_scan
from tidewater.sources.tables import table_overwrite, table_scan


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    nested.accept_repeated_keys(spark)
    return load(spark, data_dir, "user_settings")


def normalized_theme(theme: Column) -> Column:
    """Theme with surrounding white space removed and lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(theme, r"(?U)^\s+|\s+$", ""))


def extract_fields(lines: DataFrame) -> DataFrame:
    """line_no, valid, user_name, theme, theme_norm, font_size per line."""
    v = nested.parse_json("value")
    parsed = lines.select("line_no", v.alias("_v"))
    valid = nested.is_object(F.col("_v"))
    theme = nested.text_at(F.col("_v"), "user", "profile", "settings", "theme")
    return parsed.select(
        "line_no",
        valid.alias("valid"),
        nested.text_at(F.col("_v"), "user", "name").alias("user_name"),
        theme.alias("theme"),
        normalized_theme(theme).alias("theme_norm"),
        nested.int_at(F.col("_v"), "user", "profile", "settings", "font_size").alias("font_size"),
    )


def theme_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line flattened to user name, theme (raw and normalised) and font size."""
    return extract_fields(_lines(spark, data_dir))


_FIELDS_SQL = """
WITH j AS (SELECT line_no, TRY_CAST(value AS JSON) AS js FROM user_settings),
f AS (SELECT line_no,
             coalesce(json_type(js) = 'OBJECT', false) AS valid,
             CASE WHEN json_type(js, '$.user.name') = 'VARCHAR' THEN js->>'$.user.name' END AS user_name,
             CASE WHEN json_type(js, '$.user.profile.settings.theme') = 'VARCHAR'
                  THEN js->>'$.user.profile.settings.theme' END AS theme,
             CASE WHEN json_type(js, '$.user.profile.settings.font_size') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(js->>'$.user.profile.settings.font_size' AS INTEGER) END AS font_size
      FROM j)
"""

THEME_EXTRACT_SQL = (
    _FIELDS_SQL
    + "SELECT line_no, valid, user_name, theme, lower(regexp_replace(theme, '^\\s+|\\s+$', '', 'g')) AS theme_norm, "
    "font_size FROM f"
)

USER_TYPE = (
    "struct<name:string,profile:struct<settings:struct<theme:string,font_size:int>>>"
)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as a nested ``user`` record under the declared schema; null for
    invalid lines or a missing user, inner levels null when missing or null.
    The records are stored in the ``user_settings_typed`` table, and the numbers of lines and
    of invalid ones, counted by the same read, in ``user_settings_quality``."""
    lines = _lines(observing_session(spark), data_dir)
    v = F.col("_v")
    user = nested.at(v, "user")
    profile_v = nested.at(v, "user", "profile")
    settings_v = nested.at(v, "user", "profile", "settings")
    settings = F.when(
        nested.is_object(settings_v),
        F.struct(
            nested.text_at(v, "user", "profile", "settings", "theme").alias("theme"),
            nested.int_at(v, "user", "profile", "settings", "font_size").alias("font_size"),
        ),
    )
    prof = F.when(nested.is_object(profile_v), F.struct(settings.alias("settings")))
    record = F.when(
        nested.is_object(v) & nested.is_object(user),
        F.struct(nested.text_at(v, "user", "name").alias("name"), prof.alias("profile")),
    )
    parsed = lines.select("line_no", nested.parse_json("value").alias("_v"))
    parsed, counts = clean.count_while_read(parsed, {"invalid_lines": ~nested.is_object(F.col("_v"))})
    path = table_location(spark, "user_settings_typed", data_dir)
    table_overwrite(parsed.select("line_no", record.cast(USER_TYPE).alias("user")), path)
    table_overwrite(clean.count_table(spark, counts()), table_location(spark, "user_settings_quality", data_dir))
    return table_scan(spark, path)


def theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per normalised theme with shares of all lines having a theme."""
    fields = extract_fields(_lines(spark, data_dir))
    return profile.value_counts(fields, ["theme_norm"]).select("theme_norm", "n", "share")


THEME_COUNTS_SQL = (
    _FIELDS_SQL
    + """, t AS (SELECT lower(regexp_replace(theme, '^\\s+|\\s+$', '', 'g')) AS theme_norm FROM f)
SELECT theme_norm, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(theme_norm) FROM t) AS share
FROM t WHERE theme_norm IS NOT NULL GROUP BY theme_norm"""
)


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user names in order of first appearance, with their line counts."""
    fields = extract_fields(_lines(spark, data_dir))
    firsts = profile.distinct_first_seen(fields, "user_name", "line_no", "first_line", "seen_order")
    return firsts.select("user_name", "first_line", F.col("seen_order").cast("int"), "n_lines")


FIRST_SEEN_SQL = (
    _FIELDS_SQL
    + """, g AS (SELECT user_name, min(line_no) AS first_line, count(*) AS n_lines
           FROM f WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT user_name, first_line, CAST(row_number() OVER (ORDER BY first_line, user_name) AS INTEGER) AS seen_order,
       CAST(n_lines AS BIGINT) AS n_lines FROM g"""
)


def settings_slice(spark: SparkSession, data_dir: str, start: int = 10, stop: int = 24) -> DataFrame:
    """Lines at 0-based positions ``start`` up to ``stop`` in line order. Spark
    plans this as a per-partition top-(stop) followed by a small merge."""
    window = _lines(spark, data_dir).orderBy("line_no").offset(start).limit(stop - start)
    return window.select(
        (F.lit(start) - 1 + F.row_number().over(Window.orderBy("line_no"))).cast("int").alias("position"),
        "line_no",
        "value",
    )


SETTINGS_SLICE_SQL = """
SELECT CAST(rn - 1 AS INTEGER) AS position, line_no, value
FROM (SELECT line_no, value, row_number() OVER (ORDER BY line_no) AS rn FROM user_settings)
WHERE rn - 1 >= 10 AND rn - 1 < 24
"""


# A line of the log's JSON files. Leaves stay untyped, so that a number is not read as text.
LOG_SCHEMA = """line_no bigint, record struct<user: struct<name: variant,
  profile: struct<settings: struct<theme: variant, font_size: variant>>>>"""


def write_log(lines: DataFrame, path: str) -> None:
    """Write the preference log as JSON lines: each line's number and its object, null where
    the line holds none."""
    # JSON text has line breaks only between its tokens, where a space means the same
    one_line = F.regexp_replace("value", r"[\r\n]", " ")
    record = F.when(nested.is_object(nested.parse_json("value")), one_line).otherwise("null")
    lines.select(F.format_string('{"line_no":%d,"record":%s}', "line_no", record)).write.text(path)


def current_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest theme and latest font size, which may come from different lines,
    read from the log's JSON files under a declared schema."""
    path = run_location(spark, "user_settings_log")
    write_log(_lines(spark, data_dir), path)
    user = F.col("record.user")
    settings = user["profile"]["settings"]
    lines = json_scan(spark, path, LOG_SCHEMA).select(
        "line_no", nested.text_at(user["name"]).alias("user_name"),
        nested.text_at(settings["theme"]).alias("theme"), nested.int_at(settings["font_size"]).alias("font_size"),
    )

    def latest(col: str) -> Column:
        return F.max(F.when(F.col(col).isNotNull(), F.struct("line_no", col)))[col].alias(col)

    return lines.where("user_name is not null").groupBy("user_name").agg(
        latest("theme"), latest("font_size"), F.max("line_no").alias("last_line")
    )


CURRENT_SETTINGS_SQL = (
    _FIELDS_SQL
    + """SELECT user_name, arg_max(theme, line_no) FILTER (theme IS NOT NULL) AS theme,
       arg_max(font_size, line_no) FILTER (font_size IS NOT NULL) AS font_size, max(line_no) AS last_line
FROM f WHERE user_name IS NOT NULL GROUP BY user_name"""
)
