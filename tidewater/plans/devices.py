"""Device-catalog jobs over raw paged API responses (``device_pages``: page_id,
fetched_at, status, JSON body).

A body is an object ``{"page", "objects", "next"}`` or a bare array of device
objects, and some are truncated. Bodies are parsed once into Variant; keys are
matched exactly, so ``capacity`` and ``Capacity`` stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.udtfs import FIXED_VOCABULARY, sorted_terms
from tidewater.operators import intervals, nested, text
from tidewater.plans.tables import load
from tidewater.session import run_location, table_location
from tidewater.sources.rest import crawl_pages
from tidewater.sources.tables import committed_versions, table_overwrite, table_scan

# Keys of a device's "data" object, in the order request payloads list them.
PAYLOAD_DATA_KEYS = [
    "color", "capacity", "price", "generation", "year", "CPU model",
    "Hard disk size", "Description", "Capacity", "Screen size",
]
# Price every payload announces.
PAYLOAD_PRICE = 200
# Terms whose sorted distinct words name the dynamic count columns.
DYNAMIC_TERMS = "ren mi ren tos"

CATALOG_COLUMNS = [
    "page_id", "pos", "device_id", "device_name", "color", "capacity", "capacity_alt",
    "description", "price", "year", "screen_size",
]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    nested.accept_repeated_keys(spark)
    return load(spark, data_dir, "device_pages")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed (``_v``, null when missing or invalid)."""
    return pages.withColumn("_v", nested.parse_json("body"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be read, with the reason."""
    p = parsed_pages(pages)
    reason = F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string"))).when(
        F.col("body").isNull(), F.lit("empty body")
    ).when(F.col("_v").isNull(), F.lit("invalid json"))
    return p.select("page_id", "fetched_at", "status", reason.alias("reason")).where(F.col("reason").isNotNull())


def device_objects(pages: DataFrame) -> DataFrame:
    """One row per (page_id, pos) object of every readable page, typed, plus the
    page's fetch time and the raw ``data`` object as JSON text."""
    p = parsed_pages(pages).where((F.col("status") == 200) & F.col("_v").isNotNull())
    objs = p.select(
        "page_id", "fetched_at",
        F.posexplode(F.arrays_zip(nested.body_objects(F.col("_v")).alias("o"), object_texts(F.col("_v"), F.col("body")).alias("t"))).alias("pos", "z"),
    ).select("page_id", "fetched_at", "pos", F.col("z.o").alias("o"), F.col("z.t").alias("t"))
    o = F.col("o")
    data = nested.at(o, "data")
    return objs.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(o, "$.id", "string").alias("device_id"),
        F.try_variant_get(o, "$.name", "string").alias("device_name"),
        F.try_variant_get(data, "$.color", "string").alias("color"),
        F.try_variant_get(data, "$.capacity", "string").alias("capacity"),
        F.try_variant_get(data, "$.Capacity", "string").alias("capacity_alt"),
        F.try_variant_get(data, "$.Description", "string").alias("description"),
        nested.number_at(o, "data", "price").alias("price"),
        F.try_variant_get(data, "$.year", "int").alias("year"),
        nested.number_at(o, "data", "Screen size").alias("screen_size"),
        "fetched_at",
        F.when(nested.is_object(data), F.from_json("t", "struct<data: string>")["data"]).alias("data_json"),
    )


def object_texts(v: Column, body: Column) -> Column:
    """The page's device objects as JSON text in body order, numbers as strings
    spelled as in the body (Variant would normalise ``14.0`` to ``14``)."""
    body = nested.quote_numbers(body)
    as_array = F.from_json(body, "array<string>")
    as_object = F.from_json(body, "struct<objects: array<string>>")["objects"]
    return F.when(nested.kind(v) == "ARRAY", as_array).when(
        nested.kind(v) == "OBJECT", F.coalesce(as_object, F.array().cast("array<string>"))
    )


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed device rows from readable pages, stored as ``device_catalog``;
    unreadable pages go to ``device_pages_quarantine`` with the reason."""
    pages = _pages(spark, data_dir)
    table_overwrite(quarantine(pages), table_location(spark, "device_pages_quarantine", data_dir))
    path = table_location(spark, "device_catalog", data_dir)
    table_overwrite(device_objects(pages).select(*CATALOG_COLUMNS), path)
    return table_scan(spark, path)


_OBJECTS_SQL = """
WITH v AS (SELECT page_id, fetched_at, body::JSON AS js FROM device_pages
           WHERE status = 200 AND body IS NOT NULL AND json_valid(body)),
a AS (SELECT page_id, fetched_at,
             CASE json_type(js) WHEN 'ARRAY' THEN js::JSON[]
                  WHEN 'OBJECT' THEN coalesce(CASE WHEN json_type(js, '$.objects') = 'ARRAY' THEN (js->'objects')::JSON[] END, []) END AS arr
      FROM v),
o AS (SELECT page_id, fetched_at, CAST(i AS INTEGER) AS pos, arr[i + 1] AS o FROM a, range(0, len(arr)) r(i))
"""

CATALOG_INGEST_SQL = _OBJECTS_SQL + """
SELECT page_id, pos, o->>'$.id' AS device_id, o->>'$.name' AS device_name,
       o->>'$.data.color' AS color, o->>'$.data.capacity' AS capacity, o->>'$.data.Capacity' AS capacity_alt,
       o->>'$.data.Description' AS description, TRY_CAST(o->>'$.data.price' AS DOUBLE) AS price,
       TRY_CAST(o->>'$.data.year' AS INTEGER) AS year, TRY_CAST(o->>'$.data."Screen size"' AS DOUBLE) AS screen_size
FROM o
"""


def latest_per_device(rows: DataFrame) -> DataFrame:
    """One row per non-null device_id: the one with the latest fetched_at, then
    the largest page_id, then the largest pos. A maximum over a struct, so it is
    a single partial aggregate per device."""
    cols = [c for c in rows.columns if c not in ("device_id", "fetched_at", "page_id", "pos")]
    best = rows.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max(F.struct("fetched_at", "page_id", "pos", *cols)).alias("b")
    )
    return best.select("device_id", "b.*")


def upsert_latest(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` device rows into the stored latest-record table at
    ``path``: a stored row is replaced only by a newer occurrence, so replaying
    pages or adding older pages changes nothing."""
    if committed_versions(spark, path):
        current = table_scan(spark, path)
        incoming = current.unionByName(incoming.select(*current.columns))
    table_overwrite(latest_per_device(incoming), path)
    return table_scan(spark, path)


LATEST_COLUMNS = [
    "device_id", "fetched_at", "page_id", "pos", "device_name", "color", "capacity",
    "capacity_alt", "description", "price", "year", "screen_size",
]


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record per device, upserted into ``device_catalog_latest``."""
    rows = device_objects(_pages(spark, data_dir)).select(*LATEST_COLUMNS, "data_json")
    stored = upsert_latest(spark, table_location(spark, "device_catalog_latest", data_dir), rows)
    return stored.select(*LATEST_COLUMNS)


LATEST_CATALOG_SQL = _OBJECTS_SQL + """,
t AS (SELECT o->>'$.id' AS device_id, fetched_at, page_id, pos, o->>'$.name' AS device_name,
       o->>'$.data.color' AS color, o->>'$.data.capacity' AS capacity, o->>'$.data.Capacity' AS capacity_alt,
       o->>'$.data.Description' AS description, TRY_CAST(o->>'$.data.price' AS DOUBLE) AS price,
       TRY_CAST(o->>'$.data.year' AS INTEGER) AS year, TRY_CAST(o->>'$.data."Screen size"' AS DOUBLE) AS screen_size,
       row_number() OVER (PARTITION BY o->>'$.id' ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
      FROM o)
SELECT device_id, fetched_at, page_id, pos, device_name, color, capacity, capacity_alt, description, price, year, screen_size
FROM t WHERE rn = 1 AND device_id IS NOT NULL
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's prices with the periods in which they held, kept in the stored
    ``device_price_history`` table and brought up to date with the given pages."""
    prices = table_location(spark, "device_prices_seen", data_dir)
    history = table_location(spark, "device_price_history", data_dir)
    return update_price_history(spark, prices, history, _pages(spark, data_dir))


def update_price_history(spark: SparkSession, prices: str, history: str, pages: DataFrame) -> DataFrame:
    """Add the prices on ``pages`` to those stored at ``prices`` and store the history that
    follows from all of them at ``history``. Pages may come again, in any portions and order:
    a price is known by its page and position, and periods are derived anew."""
    seen = device_objects(pages).where("device_id is not null and price is not null").select(
        "device_id", "price", "fetched_at", "page_id", "pos"
    )
    if committed_versions(spark, prices):
        seen = table_scan(spark, prices).unionByName(seen)
    table_overwrite(seen.dropDuplicates(["page_id", "pos"]), prices)
    runs = (
        price_versions(table_scan(spark, prices))
        .groupBy("device_id", "version")
        .agg(F.min("price").alias("price"), F.count("*").alias("n_seen"), F.min("fetched_at").alias("valid_from"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("device_id").orderBy("version"))
    table_overwrite(runs.withColumn("valid_to", following), history)
    return table_scan(spark, history)


def price_versions(seen: DataFrame) -> DataFrame:
    """Number each device's runs of equal prices from 1 as ``version``. Changes are counted
    per device and day; what happened on earlier days is added as one row per day, so a
    device listed very often is no task of its own."""
    seen = seen.withColumn("day", F.to_date("fetched_at"))
    place = F.struct("fetched_at", "page_id", "pos")
    within = Window.partitionBy("device_id", "day").orderBy("fetched_at", "page_id", "pos")
    changed = F.coalesce((F.col("price") != F.lag("price").over(within)).cast("int"), F.lit(0))
    seen = seen.withColumn("changed", changed).withColumn("changes", F.sum("changed").over(within))
    days = seen.groupBy("device_id", "day").agg(
        F.min_by("price", place).alias("first"), F.max_by("price", place).alias("last"), F.sum("changed").alias("inner")
    )
    by_day = Window.partitionBy("device_id").orderBy("day")
    opens = F.coalesce((F.col("first") != F.lag("last").over(by_day)).cast("int"), F.lit(1))
    days = days.withColumn("opens", opens).select(
        "device_id", "day", (F.sum(F.col("opens") + F.col("inner")).over(by_day) - F.col("inner")).alias("begun")
    )
    return seen.join(days, ["device_id", "day"]).withColumn("version", (F.col("begun") + F.col("changes")).cast("int"))


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog object listed without a price, with the price then in force for its
    device; without one where the device had no price yet."""
    unpriced = device_objects(_pages(spark, data_dir)).where("device_id is not null and price is null")
    versions = price_history(spark, data_dir).select("device_id", "version", "price", "valid_from", "valid_to")
    found = intervals.in_force(
        unpriced.select("page_id", "pos", "device_id", "fetched_at"), versions, ["device_id"], "fetched_at", "valid_from", "valid_to"
    )
    return found.select("page_id", "pos", "device_id", "fetched_at", "version", "price", "valid_from")


PRICE_HISTORY_SQL = _OBJECTS_SQL + """,
p AS (SELECT o->>'$.id' AS device_id, TRY_CAST(o->>'$.data.price' AS DOUBLE) AS price, fetched_at, page_id, pos FROM o),
c AS (SELECT *, lag(price) OVER w IS DISTINCT FROM price AS changed FROM p
      WHERE device_id IS NOT NULL AND price IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY fetched_at, page_id, pos)),
n AS (SELECT *, CAST(sum(changed::INTEGER) OVER w AS INTEGER) AS version FROM c
      WINDOW w AS (PARTITION BY device_id ORDER BY fetched_at, page_id, pos)),
r AS (SELECT device_id, version, min(price) AS price, count(*) AS n_seen, min(fetched_at) AS valid_from
      FROM n GROUP BY device_id, version)
SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY version) AS valid_to FROM r
"""

PRICE_IN_FORCE_SQL = PRICE_HISTORY_SQL.replace(
    "SELECT *, lead(valid_from)", ", h AS (SELECT *, lead(valid_from)"
) + """),
e AS (SELECT page_id, pos, o->>'$.id' AS device_id, fetched_at FROM o
      WHERE o->>'$.id' IS NOT NULL AND TRY_CAST(o->>'$.data.price' AS DOUBLE) IS NULL)
SELECT e.page_id, e.pos, e.device_id, e.fetched_at, h.version, h.price, h.valid_from
FROM e LEFT JOIN h ON h.device_id = e.device_id AND h.valid_from <= e.fetched_at
     AND (h.valid_to IS NULL OR e.fetched_at < h.valid_to)
"""


def linked_page(status: Column, body: Column) -> Column:
    """The page that a response links to: the integer under ``next`` of a readable object."""
    v = nested.parse_json(body)
    return F.when((status == 200) & nested.is_object(v), nested.long_at(v, "next"))


def page_crawl(spark: SparkSession, starts: DataFrame, address: Callable[[DataFrame], DataFrame], **fetching) -> DataFrame:
    """Fetch the catalog from each ``page_id`` of ``starts`` along the links between pages,
    and report every request. ``address`` adds a ``url`` column to rows with a page_id;
    ``fetching`` goes to :func:`tidewater.sources.rest.fetch_pages`. The bodies are kept in
    the crawl's table, from which the report is read."""
    nested.accept_repeated_keys(spark)
    path = run_location(spark, "device_crawl")
    fetched = crawl_pages(spark, starts, address, linked_page, path, **fetching)
    objects = F.size(nested.body_objects(nested.parse_json("body")))
    readable = (F.col("status") == 200) & nested.parse_json("body").isNotNull()
    return fetched.select(
        "start_page", "step", "page_id", "status", "attempts", F.when(readable, objects).alias("n_objects")
    )


def payload_column(id_col: Column, name_col: Column, data_json: Column) -> Column:
    """Request body: id, name and a data object of the ten payload keys as text
    (empty when missing), with price always the number 200. Values come from
    the data object's JSON text, so numbers keep their spelling."""
    data = F.from_json(data_json, "map<string,string>")
    fields = []
    for key in PAYLOAD_DATA_KEYS:
        if key == "price":
            fields.append(F.lit(PAYLOAD_PRICE).alias(key))
        else:
            fields.append(F.coalesce(F.try_element_at(data, F.lit(key)), F.lit("")).alias(key))
    return F.to_json(F.struct(id_col.alias("id"), name_col.alias("name"), F.struct(*fields).alias("data")), {"ignoreNullFields": "false"})


def payload_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON request body for each current device."""
    rows = device_objects(_pages(spark, data_dir)).select(*LATEST_COLUMNS, "data_json")
    latest = latest_per_device(rows)
    return latest.select(
        "device_id", payload_column(F.col("device_id"), F.col("device_name"), F.col("data_json")).alias("payload")
    )


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few typed fields read straight from each raw body, with no schema."""
    p = parsed_pages(_pages(spark, data_dir))
    v = F.col("_v")
    objs = nested.body_objects(v)
    first = F.try_element_at(objs, F.lit(1))
    return p.select(
        "page_id",
        v.isNotNull().alias("valid"),
        F.size(objs).alias("n_objects"),
        F.try_variant_get(first, "$.id", "string").alias("first_id"),
        F.when(nested.kind(v) == "OBJECT", nested.long_at(v, "next")).alias("next_page"),
        nested.number_at(first, "data", "price").alias("first_price"),
    ).withColumn("n_objects", F.when(F.col("valid"), F.col("n_objects")))


PAGE_FIELDS_SQL = """
WITH v AS (SELECT page_id, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS js FROM device_pages),
a AS (SELECT page_id, js,
             CASE json_type(js) WHEN 'ARRAY' THEN js::JSON[]
                  WHEN 'OBJECT' THEN coalesce(CASE WHEN json_type(js, '$.objects') = 'ARRAY' THEN (js->'objects')::JSON[] END, []) END AS arr
      FROM v)
SELECT page_id, js IS NOT NULL AS valid, CAST(CASE WHEN js IS NOT NULL THEN len(arr) END AS INTEGER) AS n_objects,
       arr[1]->>'$.id' AS first_id,
       CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.next') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(js->>'$.next' AS BIGINT) END AS next_page,
       TRY_CAST(arr[1]->>'$.data.price' AS DOUBLE) AS first_price
FROM a
"""


def description_tokens_col(col: str = "description") -> Column:
    """Tokens of a text split on single spaces, empty tokens dropped."""
    return text.tokens(col)


def descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_objects(_pages(spark, data_dir))
    return rows.where(F.col("description").isNotNull()).select("page_id", "pos", "description")


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and number of descriptions per word over all descriptions.
    Counted per (description, word) first, combining map-side, then per word."""
    return text.term_counts(descriptions(spark, data_dir), ["page_id", "pos"], "description")


_DESC_SQL = _OBJECTS_SQL + """,
d AS (SELECT page_id, pos, o->>'$.data.Description' AS description FROM o WHERE o->>'$.data.Description' IS NOT NULL),
t AS (SELECT page_id, pos, list_filter(string_split(description, ' '), lambda x: x <> '') AS toks FROM d)
"""

DESCRIPTION_TERMS_SQL = _DESC_SQL + """
SELECT term, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT (page_id, pos)) AS BIGINT) AS docs
FROM (SELECT page_id, pos, unnest(toks) AS term FROM t) GROUP BY term
"""


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description: sorted distinct tokens, token count and long-token count."""
    toks = description_tokens_col()
    return descriptions(spark, data_dir).select(
        "page_id", "pos",
        F.array_sort(F.array_distinct(toks)).alias("tokens"),
        F.size(toks).alias("n_tokens"),
        F.size(F.filter(toks, lambda t: F.length(t) > 6)).alias("n_long"),
    )


DESCRIPTION_TOKENS_SQL = _DESC_SQL + """
SELECT page_id, pos, list_sort(list_distinct(toks)) AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens,
       CAST(len(list_filter(toks, lambda x: length(x) > 6)) AS INTEGER) AS n_long
FROM t
"""


def fixed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the fixed vocabulary ka, lo, mi per description."""
    return descriptions(spark, data_dir).select(
        "page_id", "pos", *text.vocabulary_counts("description", FIXED_VOCABULARY, "count_")
    )


FIXED_TERM_COUNTS_SQL = _DESC_SQL + """
SELECT page_id, pos, CAST(len(list_filter(toks, lambda x: x = 'ka')) AS INTEGER) AS count_ka,
       CAST(len(list_filter(toks, lambda x: x = 'lo')) AS INTEGER) AS count_lo,
       CAST(len(list_filter(toks, lambda x: x = 'mi')) AS INTEGER) AS count_mi
FROM t
"""


def dynamic_term_counts(spark: SparkSession, data_dir: str, terms: str = DYNAMIC_TERMS) -> DataFrame:
    """Per description, one count column per sorted distinct word of ``terms``."""
    return descriptions(spark, data_dir).select(
        "page_id", "pos", *text.vocabulary_counts("description", sorted_terms(terms))
    )


DYNAMIC_TERM_COUNTS_SQL = _DESC_SQL + """
SELECT page_id, pos, CAST(len(list_filter(toks, lambda x: x = 'mi')) AS INTEGER) AS mi,
       CAST(len(list_filter(toks, lambda x: x = 'ren')) AS INTEGER) AS ren,
       CAST(len(list_filter(toks, lambda x: x = 'tos')) AS INTEGER) AS tos
FROM t
"""


def fixed_term_counts_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-vocabulary counts through a Python table function."""
    from tidewater.functions.udtfs import FixedTermCounts

    d = descriptions(spark, data_dir)
    return d.lateralJoin(FixedTermCounts(F.col("description").outer())).select(
        "page_id", "pos", "count_ka", "count_lo", "count_mi"
    )


def dynamic_term_counts_udtf(spark: SparkSession, data_dir: str, terms: str = DYNAMIC_TERMS) -> DataFrame:
    """The dynamic counts through a Python table function whose columns are
    decided from the constant terms at analysis time."""
    from tidewater.functions.udtfs import DynamicTermCounts

    d = descriptions(spark, data_dir)
    out = d.lateralJoin(DynamicTermCounts(F.col("description").outer(), F.lit(terms)))
    return out.select("page_id", "pos", *sorted_terms(terms))


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages set aside as unreadable, with the reason."""
    return quarantine(_pages(spark, data_dir))


PAGE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT page_id, fetched_at, status,
         CASE WHEN status <> 200 THEN 'status ' || status WHEN body IS NULL THEN 'empty body'
              WHEN NOT json_valid(body) THEN 'invalid json' END AS reason
  FROM device_pages)
WHERE reason IS NOT NULL
"""
