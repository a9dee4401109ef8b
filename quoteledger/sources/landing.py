"""Landed response pages of the markets feed: decoding, validation and typing.

A page body is decoded once with ``from_json(body, 'array<variant>')``.  The
variant keeps every element's JSON type, so the library can tell a string
``"12"`` from a number ``12``, an absent key from a JSON ``null``, and a bare
``NaN`` token (accepted as a number) from text.  Page-level checks are
higher-order functions over the decoded array: they run inside the scan
with no shuffle, whatever the page size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteledger.functions.enrich import try_parse_feed_time
from quoteledger.schemas import FEED_FIELDS, FEED_TEXT_FIELDS, LENGTH_LIMITS, REQUIRED_KEYS

PAGE_KEY = ("snapshot_id", "page", "fetched_at")

# Variant type names that are JSON numbers.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*)$"

_END = "end_of_landed_page"
# ISO-8601 dates and times, extended (2025-01-02T03:04:05.6+01:00) or basic (20250102T030405Z).
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$|^\d{8}(T\d{4}(\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
# Rejection reasons, in the order the checks run.
REASONS = ("http_status", "not_array", "empty", "missing_required_keys", "missing_column", "bad_type", "bad_timestamp")
# Keys of which at least one element must carry each.
BATCH_COLUMNS = ("name", "market_cap", "last_updated", "price_change_percentage_24h")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page fetch (identical copies once).

    Rows equal in (snapshot_id, page, fetched_at) are copies of one fetch,
    so a plain distinct is exact; it runs as a hash aggregate that merges
    copies inside each task before the shuffle.
    """
    return pages.distinct()


def decode(pages: DataFrame) -> DataFrame:
    """Add ``elements`` (the body as an array of variants, NULL unless a JSON array)
    and ``objects`` (each element as a key-to-value map, NULL for a non-object).

    Every element is converted to a map once; all checks and field reads use
    the maps.
    """
    # A key that is repeated in a record keeps its last value instead of failing the page.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The body must be one whole value: any text after it adds to the inner array or keeps the last key from being reached.
    wrapped = F.concat(F.lit('{"page":['), F.col("body"), F.lit(f',"{_END}"],"{_END}":1}}'))
    whole = F.from_json(wrapped, f"page array<variant>, `{_END}` int", {"allowSingleQuotes": "false"})

    def page_value(w: Column) -> Column:
        alone = (w[_END] == 1) & (F.size(w["page"]) == 2)
        return F.when(alone, F.try_variant_get(F.get(w["page"], F.lit(0)), "$", "array<variant>"))

    d = pages.withColumn("elements", computed_once(whole, page_value))
    return d.withColumn("objects", F.transform("elements", as_object))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for a costly ``value`` that ``use`` names several times.

    A filter on the result may be moved to the scan, where the expression stands written out: each mention of
    ``value`` would then be computed anew.  As a lambda's argument it is mentioned once.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def as_object(el: Column) -> Column:
    """The element as a map of top-level key to value; NULL unless a JSON object."""
    return F.try_variant_get(el, "$", "map<string,variant>")


def json_type(v: Column) -> Column:
    """Variant type name (``STRING``, ``BIGINT``, ``DOUBLE``, ``DECIMAL(p,s)``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    return t.rlike(_NUMBER_TYPES)


def _value(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def has_key(m: Column, key: str) -> Column:
    return F.array_contains(F.map_keys(m), key)


def text_field(m: Column, key: str) -> Column:
    """A JSON string value as sent; NULL when absent, null, or of another type."""
    v = _value(m, key)
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_field(m: Column, key: str) -> Column:
    """A JSON number as a double (``NaN`` tokens stay NaN); NULL otherwise."""
    v = _value(m, key)
    return F.when(is_number(json_type(v)), F.try_variant_get(v, "$", "double"))


def field_type_ok(m: Column, key: str) -> Column:
    """True unless the key holds a non-null value of the wrong JSON type."""
    t = json_type(_value(m, key))
    ok = (t == "STRING") if key in FEED_TEXT_FIELDS else is_number(t)
    return F.coalesce(ok | (t == "VOID"), F.lit(True))


def has_required(m: Column) -> Column:
    return m.isNotNull() & reduce(lambda a, b: a & b, [has_key(m, k) for k in REQUIRED_KEYS])


def missing_keys(m: Column) -> Column:
    """Required keys the element lacks, in order; all of them for a non-object."""
    return F.when(m.isNull(), F.array(*[F.lit(k) for k in REQUIRED_KEYS])).otherwise(
        F.filter(F.array(*[F.when(~has_key(m, k), F.lit(k)) for k in REQUIRED_KEYS]), lambda x: x.isNotNull())
    )


def _timestamp_ok(t: Column) -> Column:
    return t.isNull() | (t.rlike(_ISO_TIME) & try_parse_feed_time(t).isNotNull())


def rejection_reason(status: Column, objects: Column) -> Column:
    """The first failing check of a page, or NULL when the daily run accepts it.

    ``objects`` is the decoded page as maps (see :func:`decode`): NULL when
    the body is not a JSON array, a NULL entry for an element that is not an
    object.
    """
    def objs(f):
        return F.exists(objects, lambda m: f(m))

    def every(f):
        return F.forall(objects, lambda m: f(m))

    checks = [
        ("http_status", status != 200),
        ("not_array", objects.isNull()),
        ("empty", F.size(objects) == 0),
        ("missing_required_keys", ~every(has_required)),
        ("missing_column", ~reduce(lambda a, b: a & b, [objs(lambda m, k=k: has_key(m, k)) for k in BATCH_COLUMNS])),
        (
            "bad_type",
            objs(lambda m: ~reduce(lambda a, b: a & b, [field_type_ok(m, k) for k in FEED_FIELDS])),
        ),
        ("bad_timestamp", ~F.forall(F.transform(objects, lambda m: text_field(m, "last_updated")), _timestamp_ok)),
    ]
    out = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        out = F.when(failed, F.lit(name)).otherwise(out)
    return out


def validate_pages(pages: DataFrame) -> DataFrame:
    """Decoded distinct pages with ``reason``, ``accepted`` and ``records`` (element count)."""
    return check_pages(distinct_pages(pages))


def check_pages(pages: DataFrame) -> DataFrame:
    """As :func:`validate_pages` for pages that hold no copies: no shuffle."""
    d = decode(pages)
    reason = computed_once(F.col("objects"), lambda objects: rejection_reason(F.col("http_status"), objects))
    return d.withColumns(
        {"reason": reason, "records": F.size("elements")}
    ).withColumns(
        {
            "accepted": F.col("reason").isNull(),
            "records": F.when(F.col("elements").isNotNull(), F.col("records")),
        }
    )


def page_validation(pages: DataFrame) -> DataFrame:
    v = validate_pages(pages)
    return v.select(*PAGE_KEY, "accepted", "reason", F.col("records").cast("int"))


def explode_elements(decoded: DataFrame, keep=(), only: Column | None = None) -> DataFrame:
    """One row per array element: 1-based ``position``, ``el`` (variant) and ``m`` (its map).

    ``only`` restricts the rows to pages where it holds.  It is applied inside
    the explode rather than as a filter, so the optimizer cannot push it below
    the decode and parse each body twice.
    """
    pairs = F.arrays_zip(F.col("elements").alias("el"), F.col("objects").alias("m"))
    if only is not None:
        pairs = F.when(only, pairs)
    e = decoded.select(*PAGE_KEY, *keep, F.posexplode(pairs).alias("_pos", "_p"))
    return e.select(
        *PAGE_KEY, *keep, (F.col("_pos") + 1).cast("int").alias("position"), F.col("_p.el").alias("el"), F.col("_p.m").alias("m")
    )


def _non_finite(v: Column) -> Column:
    d = F.try_variant_get(v, "$", "double")
    is_double = json_type(v) == "DOUBLE"
    return (
        F.when(is_double & F.isnan(d), F.lit("NaN"))
        .when(is_double & (d == float("inf")), F.lit("Infinity"))
        .when(is_double & (d == float("-inf")), F.lit("-Infinity"))
    )


def value_json(v: Column) -> Column:
    """JSON text of a value; NaN and infinities as bare tokens at any depth, as the feed sends them."""
    nested = F.regexp_replace(F.to_json(v), r'(?<=[:,\[])"(NaN|-?Infinity)"(?=[,\]}])', "$1")
    return F.coalesce(_non_finite(v), nested)


def _key_json(k: Column) -> Column:
    wrapped = F.to_json(F.struct(k.alias("k")))
    return wrapped.substr(F.lit(6), F.length(wrapped) - 6)


def record_json(el: Column, m: Column) -> Column:
    """The element as JSON text with the same values (key order and spacing may differ)."""
    entries = F.transform(
        F.map_entries(m), lambda e: F.concat(_key_json(e["key"]), F.lit(":"), value_json(e["value"]))
    )
    obj = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    return F.when(m.isNotNull(), obj).otherwise(value_json(el))


def snapshot_ingest(pages: DataFrame) -> DataFrame:
    """One row per element of every distinct page whose body is a JSON array."""
    e = explode_elements(decode(distinct_pages(pages)))
    return e.select(*PAGE_KEY, "position", record_json(F.col("el"), F.col("m")).alias("record"))


def typed_fields(m: Column) -> list[Column]:
    """The seven feed fields typed from an element's map (NULL on absence, null or wrong type)."""
    out = []
    for k in FEED_FIELDS:
        c = text_field(m, k) if k in FEED_TEXT_FIELDS else number_field(m, k)
        out.append(c.alias(k))
    return out


def extras(m: Column) -> Column:
    """Every other top-level key mapped to its value's JSON text (JSON null as NULL)."""
    known = F.array(*[F.lit(k) for k in FEED_FIELDS])
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(known, k))
    return F.transform_values(rest, lambda k, v: F.when(~F.is_variant_null(v), value_json(v)))


def records_to_table(pages: DataFrame) -> DataFrame:
    e = explode_elements(decode(distinct_pages(pages)))
    m = F.col("m")
    return e.select(
        *PAGE_KEY,
        "position",
        *typed_fields(m),
        F.coalesce(has_required(m), F.lit(False)).alias("has_required"),
        extras(m).alias("extras"),
    )


def record_quarantine(pages: DataFrame) -> DataFrame:
    """Elements of status-200 pages that break the required-key rule, with what they lack."""
    e = explode_elements(decode(distinct_pages(pages).filter(F.col("http_status") == 200)))
    m = F.col("m")
    return e.filter(~F.coalesce(has_required(m), F.lit(False))).select(
        *PAGE_KEY, "position", missing_keys(m).alias("missing"), record_json(F.col("el"), m).alias("record")
    )


def batch_counts(pages: DataFrame) -> DataFrame:
    """Record counts per distinct page at each stage of the daily run."""
    v = validate_pages(pages)
    extracted = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    passed = F.when(F.col("accepted"), extracted).otherwise(F.lit(0).cast("long"))
    return v.select(
        *PAGE_KEY,
        extracted.alias("extracted"),
        "accepted",
        passed.alias("validated"),
        passed.alias("transformed"),
        passed.alias("processed"),
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per (snapshot_id, page): the fetch with the greatest fetched_at."""
    cols = [c for c in pages.columns if c not in ("snapshot_id", "page")]
    best = F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_b")
    return pages.groupBy("snapshot_id", "page").agg(best).select(
        "snapshot_id", "page", *[F.col(f"_b.{c}").alias(c) for c in cols]
    )


def feed_page_dedupe(pages: DataFrame) -> DataFrame:
    return latest_fetches(pages).select(
        "snapshot_id", "snapshot_ts", "page", "per_page", "fetched_at", "http_status", "source_file", "body"
    )


def feed_key_catalog(pages: DataFrame) -> DataFrame:
    """Top-level keys of the landed records: how many records and pages carry each."""
    e = explode_elements(decode(distinct_pages(pages)))
    kv = e.select(*PAGE_KEY, F.explode("m").alias("key_name", "v"))
    known = F.col("key_name").isin(*FEED_FIELDS)
    return kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.is_variant_null("v")).alias("null_values"),
        F.count_distinct(*PAGE_KEY).alias("pages"),
    ).withColumn("known", known)


def snapshot_page_completeness(pages: DataFrame) -> DataFrame:
    """Per poll: pages landed, retries, and the pages and records the daily run accepts."""
    fetches = distinct_pages(pages)
    landed = fetches.groupBy("snapshot_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.count_distinct("page").alias("pages_landed"),
        F.count(F.lit(1)).alias("_fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    latest = decode(latest_fetches(fetches)).withColumn(
        "_ok", rejection_reason(F.col("http_status"), F.col("objects")).isNull()
    )
    acc = latest.groupBy(F.col("snapshot_id").alias("_sid")).agg(
        F.count_if("_ok").alias("pages_accepted"),
        F.sum(F.when(F.col("_ok"), F.size("elements")).otherwise(0)).cast("long").alias("records_accepted"),
    )
    j = landed.join(acc, F.col("snapshot_id") == F.col("_sid"))
    return j.select(
        "snapshot_id",
        "snapshot_ts",
        "pages_landed",
        (F.col("_fetches") - F.col("pages_landed")).alias("retries"),
        "pages_accepted",
        "records_accepted",
        "first_fetched",
        "last_fetched",
    )


def page_records(decoded: DataFrame, keep=(), only: Column | None = None) -> DataFrame:
    """Elements of decoded pages (where ``only`` holds) as rows of the seven typed feed fields."""
    e = explode_elements(decoded, keep, only)
    return e.select(*PAGE_KEY, *keep, "position", *typed_fields(F.col("m")))


def with_typed_records(checked: DataFrame) -> DataFrame:
    """Checked pages with ``rows``, the typed records of accepted ones, in place of the decoded JSON.

    Stored, decoded JSON takes many times the space of the page: every value carries the names of all keys.
    """
    rows = F.transform("objects", lambda m: F.struct(*typed_fields(m)))
    return checked.withColumn("rows", F.when(F.col("accepted"), rows)).drop("elements", "objects")


def has_long_text() -> Column:
    """Whether a kept record of the page has a text that may be too long for the history.

    Only such pages can break a length limit.  Symbols are measured in upper case, as they are stored.
    """
    long = lambda c, text: F.length(text) > LENGTH_LIMITS[c]
    too_long = F.exists("rows", lambda r: long("id", r["id"]) | long("symbol", F.upper(r["symbol"])) | long("name", r["name"]))
    return F.coalesce(too_long, F.lit(False))


def accepted_records(pages: DataFrame, keep=()) -> DataFrame:
    """The records that :func:`with_typed_records` kept, as rows like those of :func:`page_records`."""
    e = pages.select(*PAGE_KEY, *keep, F.posexplode("rows").alias("_pos", "_r"))
    return e.select(*PAGE_KEY, *keep, (F.col("_pos") + 1).cast("int").alias("position"), "_r.*")


def feed_closes(pages: DataFrame) -> DataFrame:
    """Each asset's last price per day in the accepted pages: latest poll, then fetch, page and position."""
    rows = page_records(validate_pages(pages), keep=("snapshot_ts",), only=F.col("accepted"))
    priced = rows.filter(F.col("id").isNotNull() & F.col("current_price").isNotNull() & ~F.isnan("current_price"))
    last = F.struct("snapshot_ts", "fetched_at", "snapshot_id", "page", "position")
    return priced.groupBy("id", F.to_date("snapshot_ts").alias("day")).agg(F.max_by("current_price", last).alias("feed_close"))
