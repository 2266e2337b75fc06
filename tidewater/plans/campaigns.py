"""Jobs over the raw marketing export ``campaigns``.

The export arrives with padded or clashing headers, money as text with ``$``,
misspelt channels, seven spellings of a yes/no flag, dates in three formats,
campaigns that end before they start, extreme spend and a packed campaign name.
These jobs parse, repair, audit, profile and report on it, and one of them
chains every step into a typed, stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.functions import parsing
from tidewater.functions.udfs import udf_text_parts
from tidewater.operators import clean, similar
from tidewater.plans.tables import load
from tidewater.session import observing_session, run_location, table_location
from tidewater.sources.files import csv_read_back, csv_write, inline_table
from tidewater.sources.tables import table_overwrite, table_scan

# Channel misspellings in the export and their corrections; "N/A" means unknown.
CHANNEL_FIXES = {
    "Facebok": "Facebook",
    "Insta_gram": "Instagram",
    "Gogle": "Google Ads",
    "Tik_Tok": "TikTok",
    "E-mail": "Email",
    "N/A": None,
}

# Season inside a packed campaign name such as Q3_Summer_0042.
SEASON_PATTERN = r"Q\d_([^_]+)_"

# Relative weight of each marketing channel when weighting spend.
CHANNEL_WEIGHTS = [
    ("Facebook", 1.0),
    ("Instagram", 0.9),
    ("Google Ads", 1.2),
    ("TikTok", 0.8),
    ("Email", 0.5),
]

# Name of the accidental duplicate of the clicks column in the export.
TWIN_COLUMNS = ("Clicks_2",)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "campaigns")


def channel_fixed(col: str | Column = "Channel") -> Column:
    return clean.replace_values(col, CHANNEL_FIXES)


def season_of(col: str | Column = "Campaign_Name") -> Column:
    return clean.extract_pattern(col, SEASON_PATTERN)


# --- single steps -------------------------------------------------------------


def headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised column names, twin clicks column dropped, raw values kept."""
    return clean.normalize_headers(_raw(spark, data_dir).drop(*TWIN_COLUMNS))


HEADERS_SQL = """
SELECT Campaign_ID AS campaign_id, Campaign_Name AS campaign_name, Start_Date AS start_date,
       End_Date AS end_date, Channel AS channel, Impressions AS impressions, Clicks AS clicks,
       Spend AS spend, Conversions AS conversions, Active AS active, Campaign_Tag AS campaign_tag
FROM campaigns
"""


def spend_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money text in Spend as a number."""
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Spend").alias("spend_text"),
        parsing.money("Spend").alias("spend"),
    )


_MONEY_SQL = "TRY_CAST(NULLIF(regexp_replace(Spend, '[^0-9.\\-]', '', 'g'), '') AS DOUBLE)"
_CHANNEL_SQL = """CASE Channel WHEN 'Facebok' THEN 'Facebook' WHEN 'Insta_gram' THEN 'Instagram'
  WHEN 'Gogle' THEN 'Google Ads' WHEN 'Tik_Tok' THEN 'TikTok' WHEN 'E-mail' THEN 'Email'
  WHEN 'N/A' THEN NULL ELSE Channel END"""


def _ts_sql(col: str) -> str:
    return (
        f"coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%d'),"
        f" try_strptime({col}, '%d/%m/%Y'))"
    )


SPEND_PARSE_SQL = f"SELECT Campaign_ID AS campaign_id, Spend AS spend_text, {_MONEY_SQL} AS spend FROM campaigns"


def channel_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed channel misspellings corrected, N/A as null, other values kept."""
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Channel").alias("channel_raw"),
        channel_fixed().alias("channel"),
    )


CHANNEL_FIX_SQL = f"SELECT Campaign_ID AS campaign_id, Channel AS channel_raw, {_CHANNEL_SQL} AS channel FROM campaigns"


def active_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Active flag's mixed spellings as a boolean."""
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Active").alias("active_raw"),
        parsing.boolean_flag("Active").alias("active"),
    )


ACTIVE_PARSE_SQL = """
SELECT Campaign_ID AS campaign_id, Active AS active_raw,
       coalesce(lower(trim(Active)) IN ('true', 'yes', 'y', '1'), false) AS active
FROM campaigns
"""


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end date text in any of the three formats as timestamps."""
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        parsing.timestamp_text("Start_Date").alias("start_date"),
        parsing.timestamp_text("End_Date").alias("end_date"),
    )


DATE_PARSE_SQL = f"""
SELECT Campaign_ID AS campaign_id, {_ts_sql('Start_Date')} AS start_date, {_ts_sql('End_Date')} AS end_date
FROM campaigns
"""


def violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a cross-column rule (clicks above impressions, end before
    start), one row per broken rule, nothing repaired."""
    raw = _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Impressions").alias("impressions"),
        F.col("Clicks").alias("clicks"),
        parsing.timestamp_text("Start_Date").alias("start_date"),
        parsing.timestamp_text("End_Date").alias("end_date"),
    )
    rules = {
        "clicks_over_impressions": F.col("clicks") > F.col("impressions"),
        "end_before_start": F.col("end_date") < F.col("start_date"),
    }
    found = clean.find_violations(raw, rules, raw.columns)
    return found.select("campaign_id", "rule", "impressions", "clicks", "start_date", "end_date")


VIOLATIONS_SQL = f"""
WITH p AS (SELECT Campaign_ID AS campaign_id, Impressions AS impressions, Clicks AS clicks,
                  {_ts_sql('Start_Date')} AS start_date, {_ts_sql('End_Date')} AS end_date
           FROM campaigns)
SELECT campaign_id, 'clicks_over_impressions' AS rule, impressions, clicks, start_date, end_date
FROM p WHERE clicks > impressions
UNION ALL
SELECT campaign_id, 'end_before_start' AS rule, impressions, clicks, start_date, end_date
FROM p WHERE end_date < start_date
"""


def date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """End set to start + 30 days where a campaign ends before it starts."""
    parsed = date_parse(spark, data_dir)
    new_end, repaired = clean.repair_date_order("start_date", "end_date", 30)
    return parsed.select("campaign_id", "start_date", new_end.alias("end_date"), repaired.alias("repaired"))


DATE_REPAIR_SQL = f"""
WITH p AS (SELECT Campaign_ID AS campaign_id, {_ts_sql('Start_Date')} AS s, {_ts_sql('End_Date')} AS e FROM campaigns)
SELECT campaign_id, s AS start_date,
       CASE WHEN e < s THEN s + INTERVAL 30 DAY ELSE e END AS end_date,
       coalesce(e < s, false) AS repaired
FROM p
"""


def spend_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend capped at the upper fence Q3 + 3 IQR over all rows; no lower cap."""
    parsed = _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"), parsing.money("Spend").alias("spend")
    )
    capped = clean.cap_outliers(parsed.withColumn("spend_capped", F.col("spend")), "spend_capped", 3.0, "limit")
    return capped.select("campaign_id", "spend", "limit", "spend_capped")


SPEND_CAP_SQL = f"""
WITH p AS (SELECT Campaign_ID AS campaign_id, {_MONEY_SQL} AS spend FROM campaigns),
q AS (SELECT quantile_cont(spend, 0.75) + 3 * (quantile_cont(spend, 0.75) - quantile_cont(spend, 0.25)) AS lim FROM p)
SELECT campaign_id, spend, lim AS "limit", CASE WHEN spend > lim THEN lim ELSE spend END AS spend_capped
FROM p, q
"""


def season_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season packed inside the campaign name, null when absent."""
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.col("Campaign_Name").alias("campaign_name"),
        season_of().alias("season"),
    )


SEASON_EXTRACT_SQL = """
SELECT Campaign_ID AS campaign_id, Campaign_Name AS campaign_name,
       NULLIF(regexp_extract(Campaign_Name, 'Q\\d_([^_]+)_', 1), '') AS season
FROM campaigns
"""


# --- the whole chain ------------------------------------------------------------


def typed_campaigns(raw: DataFrame) -> DataFrame:
    """Raw export to typed columns: headers, money, channel, flag, dates and season."""
    df = clean.normalize_headers(raw.drop(*TWIN_COLUMNS))
    new_end, _ = clean.repair_date_order("start_date", "end_date", 30)
    return df.withColumns(
        {
            "spend": parsing.money("spend"),
            "channel": channel_fixed("channel"),
            "active": parsing.boolean_flag("active"),
            "start_date": parsing.timestamp_text("start_date"),
            "end_date": parsing.timestamp_text("end_date"),
            "season": season_of("campaign_name"),
        }
    ).withColumn("end_date", new_end)


def clean_campaigns(raw: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Raw export to typed table: headers, money, channel, flag, dates, date
    order, spend cap and season, in that order. ``rows`` stands for ``raw`` in the result
    if given, so that the search for the spend cap doesn't count as reading it."""
    fence = clean.upper_fence(typed_campaigns(raw), "spend", 3.0)
    return clean.cap_at(typed_campaigns(raw if rows is None else rows), "spend", fence).select(
        "campaign_id", "campaign_name", "start_date", "end_date", "channel", "impressions",
        "clicks", "spend", "conversions", "active", "campaign_tag", "season",
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and store it as the ``campaigns_clean`` table. What was wrong
    with the rows is counted as they are read for it and stored as ``campaigns_problems``."""
    path = table_location(spark, "campaigns_clean", data_dir)
    raw = _raw(observing_session(spark), data_dir)
    rows, counts = clean.count_while_read(raw, row_problems())
    table_overwrite(clean_campaigns(raw, rows), path)
    table_overwrite(clean.count_table(spark, counts()), table_location(spark, "campaigns_problems", data_dir))
    return table_scan(spark, path)


_CLEAN_CTE = f"""
p AS (SELECT Campaign_ID AS campaign_id, Campaign_Name AS campaign_name,
             {_ts_sql('Start_Date')} AS s, {_ts_sql('End_Date')} AS e,
             {_CHANNEL_SQL} AS channel, Impressions AS impressions, Clicks AS clicks,
             {_MONEY_SQL} AS spend, Conversions AS conversions,
             coalesce(lower(trim(Active)) IN ('true', 'yes', 'y', '1'), false) AS active,
             Campaign_Tag AS campaign_tag,
             NULLIF(regexp_extract(Campaign_Name, 'Q\\d_([^_]+)_', 1), '') AS season
      FROM campaigns),
q AS (SELECT quantile_cont(spend, 0.75) + 3 * (quantile_cont(spend, 0.75) - quantile_cont(spend, 0.25)) AS lim FROM p),
c AS (SELECT campaign_id, campaign_name, s AS start_date,
             CASE WHEN e < s THEN s + INTERVAL 30 DAY ELSE e END AS end_date,
             channel, impressions, clicks,
             CASE WHEN spend > lim THEN lim ELSE spend END AS spend,
             conversions, active, campaign_tag, season
      FROM p, q)
"""

CLEAN_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM c"


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns, spend, click-through and conversion rates per channel and season
    of the cleaned table, repeated rows counted once."""
    cleaned = clean_campaigns(_raw(spark, data_dir)).dropDuplicates()
    conv_clicks = F.when(F.col("conversions").isNotNull(), F.col("clicks"))
    agg = cleaned.groupBy("channel", "season").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("_conv"),
        F.sum(conv_clicks).alias("_conv_clicks"),
    )
    return agg.select(
        "channel", "season", "campaigns", "spend", "impressions", "clicks",
        F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr"),
        F.try_divide(F.col("_conv").cast("double"), F.col("_conv_clicks")).alias("conversion_rate"),
    )


CHANNEL_PERFORMANCE_SQL = f"""
WITH {_CLEAN_CTE}, d AS (SELECT DISTINCT * FROM c)
SELECT channel, season, CAST(count(*) AS BIGINT) AS campaigns, sum(spend) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(clicks) AS DOUBLE) / NULLIF(sum(impressions), 0) AS ctr,
       CAST(sum(conversions) AS DOUBLE)
         / NULLIF(sum(CASE WHEN conversions IS NOT NULL THEN clicks END), 0) AS conversion_rate
FROM d GROUP BY channel, season
"""


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns running and their spend per day and channel, each campaign's spend spread
    evenly over its days. Campaigns with the same channel and dates are summed before they
    are spread, so the days to expand grow with the distinct periods, not with the rows."""
    periods = (
        clean_campaigns(_raw(spark, data_dir)).dropDuplicates()
        .where("start_date is not null and end_date is not null and spend is not null")
        .groupBy("channel", F.to_date("start_date").alias("first"), F.to_date("end_date").alias("last"))
        .agg(F.count("*").alias("campaigns"), F.sum("spend").alias("spend"))
    )
    daily = periods.select(
        F.explode(F.sequence("first", "last")).alias("day"), "channel", "campaigns",
        (F.col("spend") / (F.datediff("last", "first") + 1)).alias("spend"),
    )
    return daily.groupBy("day", "channel").agg(F.sum("campaigns").alias("campaigns"), F.sum("spend").alias("spend"))


DAILY_SPEND_SQL = f"""
WITH {_CLEAN_CTE}, d AS (SELECT DISTINCT * FROM c),
e AS (SELECT channel, spend / (date_diff('day', start_date, end_date) + 1) AS spend,
             unnest(generate_series(CAST(start_date AS DATE), CAST(end_date AS DATE), INTERVAL 1 DAY)) AS day
      FROM d WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND spend IS NOT NULL)
SELECT CAST(day AS DATE) AS day, channel, count(*) AS campaigns, sum(spend) AS spend FROM e GROUP BY 1, 2
"""

# Quarter, season and id inside a packed campaign name such as Q3_Summer_0042.
NAME_PARTS = r"Q(?P<quarter>[0-9])_(?P<season>[^_]+)_(?P<name_id>[^ ]*)"


def name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's packed name split by one function that returns a struct, and whether
    its id and quarter agree with the campaign's own columns."""
    named = _raw(spark, data_dir).select("Campaign_ID", "Campaign_Name", "Start_Date").dropDuplicates(["Campaign_ID"])
    parts = named.withColumn("parts", udf_text_parts("Campaign_Name", NAME_PARTS))
    quarter = F.col("parts.quarter").cast("int")
    return parts.select(
        F.col("Campaign_ID").alias("campaign_id"), quarter.alias("quarter"), "parts.season", "parts.name_id",
        (F.col("parts.name_id") == F.col("Campaign_ID")).alias("id_matches"),
        (quarter == F.quarter(parsing.timestamp_text("Start_Date"))).alias("quarter_matches"),
    )


NAME_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT Campaign_ID AS campaign_id, {_ts_sql('Start_Date')} AS s,
                  CASE WHEN regexp_matches(Campaign_Name, 'Q[0-9]_[^_]+_')
                       THEN regexp_extract(Campaign_Name, 'Q([0-9])_([^_]+)_([^ ]*)', ['q', 'season', 'name_id']) END AS p
           FROM campaigns)
SELECT campaign_id, CAST(p.q AS INTEGER) AS quarter, p.season AS season, p.name_id AS name_id,
       p.name_id = campaign_id AS id_matches, CAST(p.q AS INTEGER) = quarter(s) AS quarter_matches
FROM d
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and step (channel fix, date repair, spend cap), the value
    before and after, for the steps that changed something."""
    raw = _raw(spark, data_dir)
    fence = F.lit(clean.upper_fence(raw.select(parsing.money("Spend").alias("s")), "s")).cast("double")
    one = raw.select("Campaign_ID", "Channel", "Start_Date", "End_Date", "Spend").dropDuplicates(["Campaign_ID"])
    start = parsing.timestamp_text("Start_Date")
    end = parsing.timestamp_text("End_Date")
    new_end, _ = clean.repair_date_order(start, end, 30)
    spend = parsing.money("Spend")
    capped = F.when(spend > fence, fence).otherwise(spend)
    steps = F.array(
        F.struct(F.lit("channel").alias("step"), F.col("Channel").alias("before"),
                 channel_fixed().alias("after")),
        F.struct(F.lit("end_date").alias("step"), end.cast("string").alias("before"),
                 new_end.cast("string").alias("after")),
        F.struct(F.lit("spend").alias("step"), spend.cast("string").alias("before"),
                 capped.cast("string").alias("after")),
    )
    changes = one.select(F.col("Campaign_ID").alias("campaign_id"), F.inline(steps))
    return changes.where(~F.col("before").eqNullSafe(F.col("after")))


def dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the export once, raw columns unchanged."""
    return clean.drop_duplicate_rows(_raw(spark, data_dir))


DEDUP_SQL = "SELECT DISTINCT * FROM campaigns"


def conversion_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing conversions filled with the (rounded) median of their channel."""
    base = _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        channel_fixed().alias("channel"),
        F.col("Conversions").alias("raw_conv"),
    )
    filled = clean.group_median_fill(base, "raw_conv", "channel", "conversions", "imputed")
    return filled.select("campaign_id", "channel", "conversions", "imputed")


CONVERSION_IMPUTE_SQL = f"""
WITH p AS (SELECT Campaign_ID AS campaign_id, {_CHANNEL_SQL} AS channel, Conversions AS conv FROM campaigns),
m AS (SELECT channel, CAST(round(quantile_cont(conv, 0.5)) AS BIGINT) AS med FROM p GROUP BY channel)
SELECT p.campaign_id, p.channel, coalesce(p.conv, m.med) AS conversions,
       (p.conv IS NULL AND m.med IS NOT NULL) AS imputed
FROM p LEFT JOIN m ON p.channel IS NOT DISTINCT FROM m.channel
"""


def row_problems() -> dict[str, Column]:
    """What can be wrong with a single row of the raw export."""
    fixed = channel_fixed()
    start, end = parsing.timestamp_text("Start_Date"), parsing.timestamp_text("End_Date")
    typos = [k for k, v in CHANNEL_FIXES.items() if v is not None]
    return {
        "negative_spend": parsing.money("Spend") < 0,
        "dollar_spend": F.col("Spend").contains("$"),
        "null_conversions": F.col("Conversions").isNull(),
        "channel_typo": F.col("Channel").isin(typos),
        "channel_na": F.col("Channel") == "N/A",
        "tag_mismatch": fixed.isNotNull() & (F.col("Campaign_Tag") != F.upper(F.substring(fixed, 1, 2))),
        "clicks_over_impressions": F.col("Clicks") > F.col("Impressions"),
        "end_before_start": end < start,
        "start_unparsed": F.col("Start_Date").isNotNull() & start.isNull(),
    }


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per planted data-quality problem.

    Identical rows are grouped first (a map-side combined aggregate), which
    gives the distinct-row count and weights every other count by the group
    size, so the whole report is one shuffle and one global aggregate.
    """
    raw = _raw(spark, data_dir)
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0))

    one = grouped.agg(
        weighted(F.lit(True)).alias("rows"),
        (weighted(F.lit(True)) - F.count(F.lit(1))).alias("repeated_rows"),
        *[weighted(cond).alias(name) for name, cond in row_problems().items()],
    )
    return clean.metric_rows(one, one.columns)


QUALITY_REPORT_SQL = f"""
WITH p AS (SELECT *, {_MONEY_SQL} AS spend_num, {_CHANNEL_SQL} AS fixed,
                  {_ts_sql('Start_Date')} AS s, {_ts_sql('End_Date')} AS e FROM campaigns),
a AS (SELECT count(*) AS rows,
             count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns)) AS repeated_rows,
             count(*) FILTER (WHERE spend_num < 0) AS negative_spend,
             count(*) FILTER (WHERE contains(Spend, '$')) AS dollar_spend,
             count(*) FILTER (WHERE Conversions IS NULL) AS null_conversions,
             count(*) FILTER (WHERE Channel IN ('Facebok', 'Insta_gram', 'Gogle', 'Tik_Tok', 'E-mail')) AS channel_typo,
             count(*) FILTER (WHERE Channel = 'N/A') AS channel_na,
             count(*) FILTER (WHERE fixed IS NOT NULL AND Campaign_Tag <> upper(substr(fixed, 1, 2))) AS tag_mismatch,
             count(*) FILTER (WHERE Clicks > Impressions) AS clicks_over_impressions,
             count(*) FILTER (WHERE e < s) AS end_before_start,
             count(*) FILTER (WHERE Start_Date IS NOT NULL AND s IS NULL) AS start_unparsed
      FROM p)
SELECT metric, CAST(value AS BIGINT) AS value FROM a
UNPIVOT (value FOR metric IN (rows, repeated_rows, negative_spend, dollar_spend, null_conversions,
         channel_typo, channel_na, tag_mismatch, clicks_over_impressions, end_before_start, start_unparsed))
"""


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its type and non-null count."""
    return clean.profile_table(_raw(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the campaigns as headed CSV into a fresh folder and read it back
    under the table's own schema."""
    raw = _raw(spark, data_dir)
    path = run_location(spark, "campaigns_csv")
    csv_write(raw, path)
    return csv_read_back(spark, path, raw.schema)


def sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable sample chosen by a hash of the campaign id, so copies of a row
    are kept or dropped together."""
    raw = _raw(spark, data_dir)
    keep = parsing.unsigned_hash_fraction(F.col("Campaign_ID"), seed) < fraction
    return raw.where(keep).select(
        F.col("Campaign_ID").alias("campaign_id"), F.col("Campaign_Name").alias("campaign_name")
    )


SAMPLE_SQL = """
SELECT Campaign_ID AS campaign_id, Campaign_Name AS campaign_name FROM campaigns
WHERE CAST(('0x' || substr(md5('42:' || Campaign_ID), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
"""


def text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display codes from campaign text: joined labels, zero-padded clicks, id
    tail, upper-case name, a dollar test and the spend without dollars."""
    clicks = F.col("Clicks").cast("string")
    return _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        F.concat_ws("|", "Channel", "Campaign_Tag").alias("label"),
        F.when(F.length(clicks) >= 8, clicks).otherwise(F.lpad(clicks, 8, "0")).alias("padded_clicks"),
        F.expr("right(trim(Campaign_ID), 6)").alias("id_tail"),
        F.upper("Campaign_Name").alias("upper_name"),
        F.coalesce(F.col("Spend").contains("$"), F.lit(False)).alias("has_dollar"),
        F.replace(F.col("Spend"), F.lit("$"), F.lit("")).alias("spend_plain"),
    )


TEXT_FIELDS_SQL = """
SELECT Campaign_ID AS campaign_id, concat_ws('|', Channel, Campaign_Tag) AS label,
       CASE WHEN length(CAST(Clicks AS VARCHAR)) >= 8 THEN CAST(Clicks AS VARCHAR)
            ELSE lpad(CAST(Clicks AS VARCHAR), 8, '0') END AS padded_clicks,
       right(trim(Campaign_ID), 6) AS id_tail, upper(Campaign_Name) AS upper_name,
       coalesce(contains(Spend, '$'), false) AS has_dollar, replace(Spend, '$', '') AS spend_plain
FROM campaigns
"""


def channel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend weighted by a small inline table of channel weights (broadcast: it
    has a fixed handful of rows)."""
    weights = spark.createDataFrame(
        CHANNEL_WEIGHTS,
        StructType([StructField("w_channel", StringType()), StructField("weight", DoubleType())]),
    )
    base = _raw(spark, data_dir).select(
        F.col("Campaign_ID").alias("campaign_id"),
        channel_fixed().alias("channel"),
        parsing.money("Spend").alias("spend"),
    )
    joined = base.join(F.broadcast(weights), base["channel"] == weights["w_channel"], "left")
    return joined.select(
        "campaign_id", "channel", "weight", (F.col("spend") * F.col("weight")).alias("weighted_spend")
    )


CHANNEL_WEIGHTS_SQL = f"""
WITH w(channel, weight) AS (VALUES ('Facebook', 1.0::DOUBLE), ('Instagram', 0.9), ('Google Ads', 1.2),
                                   ('TikTok', 0.8), ('Email', 0.5)),
p AS (SELECT Campaign_ID AS campaign_id, {_CHANNEL_SQL} AS channel, {_MONEY_SQL} AS spend FROM campaigns)
SELECT p.campaign_id, p.channel, w.weight, p.spend * w.weight AS weighted_spend
FROM p LEFT JOIN w ON p.channel = w.channel
"""


PROFILE_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position, type, CAST(non_null AS BIGINT) AS non_null,
       CAST((SELECT count(*) FROM campaigns) AS BIGINT) AS rows
FROM (
  SELECT 'Campaign_ID' AS column_name, 1 AS position, 'string' AS type, count(Campaign_ID) AS non_null FROM campaigns
  UNION ALL SELECT 'Campaign_Name', 2, 'string', count(Campaign_Name) FROM campaigns
  UNION ALL SELECT 'Start_Date', 3, 'string', count(Start_Date) FROM campaigns
  UNION ALL SELECT 'End_Date', 4, 'string', count(End_Date) FROM campaigns
  UNION ALL SELECT 'Channel', 5, 'string', count(Channel) FROM campaigns
  UNION ALL SELECT 'Impressions', 6, 'bigint', count(Impressions) FROM campaigns
  UNION ALL SELECT 'Clicks', 7, 'bigint', count(Clicks) FROM campaigns
  UNION ALL SELECT 'Spend', 8, 'string', count(Spend) FROM campaigns
  UNION ALL SELECT 'Conversions', 9, 'bigint', count(Conversions) FROM campaigns
  UNION ALL SELECT 'Active', 10, 'string', count(Active) FROM campaigns
  UNION ALL SELECT 'Clicks_2', 11, 'bigint', count(Clicks_2) FROM campaigns
  UNION ALL SELECT 'Campaign_Tag', 12, 'string', count(Campaign_Tag) FROM campaigns)
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM campaigns"


def channel_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel spelling of the export with the known channel that it most likely means:
    one within two characters and nearer than any other. Catches misspellings that no list of
    fixes has yet."""
    known = inline_table(spark, [(name,) for name in sorted(set(CHANNEL_FIXES.values()) - {None})], "channel string")
    counts = _raw(spark, data_dir).groupBy("Channel").agg(F.count("*").alias("n"))
    matches = similar.nearest_known(counts.select("Channel"), known)
    return matches.join(counts, matches["value"] == counts["Channel"]).select(
        F.col("value").alias("channel"), "n", F.col("match").alias("known_channel"), "distance"
    )


CHANNEL_MATCHES_SQL = f"""
WITH k AS (SELECT unnest([{", ".join(repr(v) for v in CHANNEL_FIXES.values() if v)}]) AS known),
c AS (SELECT Channel AS channel, CAST(count(*) AS BIGINT) AS n FROM campaigns WHERE Channel IS NOT NULL GROUP BY 1),
m AS (SELECT channel, known, CAST(levenshtein(channel, known) AS INTEGER) AS distance FROM c, k WHERE levenshtein(channel, known) <= 2
      QUALIFY rank() OVER (PARTITION BY channel ORDER BY levenshtein(channel, known)) = 1),
s AS (SELECT channel, min(known) AS known_channel, min(distance) AS distance FROM m GROUP BY 1 HAVING count(*) = 1)
SELECT c.channel, c.n, s.known_channel, s.distance FROM c LEFT JOIN s USING (channel)
"""
