"""Catalog reads and request checks: views, lookups, sorting, paging, ids, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlewave.functions.conform import parse_iso_date
from titlewave.functions.ids import ID_PREFIX, format_id, id_number, id_sort_key
from titlewave.operators.ordered import number_rows
from titlewave.schema import KEY, PAYLOAD, TITLE_COLUMNS

# Text fields of a title (everything but the key, the date and the year).
TEXT_FIELDS = [c for c in PAYLOAD if c not in ("date_added", "release_year")]

# Pages whose end lies within this many rows are served by a bounded top-k
# sort; deeper pages number the whole ordered catalog instead, so no task
# ever holds more than this many rows for a page.
TOP_K_PAGE_LIMIT = 100_000


def list_view(catalog: DataFrame) -> DataFrame:
    """Id, title and type of every title."""
    return catalog.select(KEY, "title", "type")


def detail_view(catalog: DataFrame) -> DataFrame:
    """Every column of every title."""
    return catalog.select(*TITLE_COLUMNS)


def lookup(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per distinct requested key: the catalog row if any, and ``found``."""
    wanted = keys.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    hits = catalog.select(*TITLE_COLUMNS, F.lit(True).alias("_hit"))
    j = wanted.join(hits, KEY, "left")
    return j.select(*TITLE_COLUMNS, F.coalesce(F.col("_hit"), F.lit(False)).alias("found"))


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def missing_required(catalog: DataFrame) -> DataFrame:
    """Titles lacking title, type (null or empty) or year (null), with the missing names."""
    missing = F.array_compact(F.array(
        F.when(_blank("title"), F.lit("title")),
        F.when(_blank("type"), F.lit("type")),
        F.when(F.col("release_year").isNull(), F.lit("release_year")),
    ))
    return catalog.select(KEY, missing.alias("missing")).filter(F.size("missing") > 0)


def with_sort_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("sort_key", id_sort_key(KEY))


def natural_order() -> list[F.Column]:
    """Ascending by the digits of the id (ids without digits last), then by id."""
    return [F.col("sort_key").asc_nulls_last(), F.col(KEY).asc()]


def natural_sort(catalog: DataFrame, scratch: str) -> DataFrame:
    """Every title with its natural-order position 1..n, its id and sort key."""
    keyed = with_sort_key(catalog.select(KEY))
    numbered = number_rows(keyed, natural_order(), "position", scratch)
    return numbered.select("position", KEY, "sort_key")


def _check_page(page_no: int, size: int) -> None:
    if page_no < 0:
        raise ValueError(f"page must not be negative, got {page_no}")
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")


def page(catalog: DataFrame, page_no: int, size: int, scratch: str) -> DataFrame:
    """One page of the catalog in natural order: position, id, title and type.

    A negative page or a size below 1 is an error.
    """
    _check_page(page_no, size)
    start = page_no * size
    keyed = with_sort_key(catalog.select(KEY, "title", "type"))
    if start + size <= TOP_K_PAGE_LIMIT:
        top = keyed.orderBy(*natural_order()).offset(start).limit(size)
        # The page is at most ``size`` rows, so numbering it in one partition is cheap.
        w = Window.orderBy(*natural_order())
        return top.select((F.row_number().over(w) + F.lit(start)).cast("long").alias("position"),
                          KEY, "title", "type")
    numbered = number_rows(keyed, natural_order(), "position", scratch)
    return (numbered.filter((F.col("position") > start) & (F.col("position") <= start + size))
            .select("position", KEY, "title", "type"))


def store_in_order(catalog: DataFrame, folder: str, scratch: str) -> DataFrame:
    """Write a version of the catalog in natural order with each title's ``position``, for reading pages of any depth.

    Each file covers one range of positions. Parquet keeps the smallest and largest
    position of every row group, so a reader skips all groups but those of its page.
    """
    numbered = number_rows(with_sort_key(catalog.select(*TITLE_COLUMNS)), natural_order(), "position", scratch)
    numbered.drop("sort_key").repartitionByRange("position").sortWithinPartitions("position").write.parquet(folder)
    return catalog.sparkSession.read.parquet(folder)


def stored_page(in_order: DataFrame, page_no: int, size: int) -> DataFrame:
    """One page of a catalog stored by ``store_in_order``; reads little more than the page, however deep it is."""
    _check_page(page_no, size)
    start = page_no * size
    return in_order.where((F.col("position") > start) & (F.col("position") <= start + size)).select("position", KEY, "title", "type")


def page_totals(catalog: DataFrame, size: int = 100) -> DataFrame:
    """Total rows and total pages (rounded up) for a page size."""
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    n = F.count(F.lit(1))
    return catalog.agg(n.cast("long").alias("total_elements"),
                       F.ceil(n / F.lit(size)).cast("long").alias("total_pages"))


def max_id_number(catalog: DataFrame, prefix: str = ID_PREFIX) -> int:
    """The largest allocation number among catalog ids, 0 when none has one."""
    m = catalog.agg(F.max(id_number(KEY, prefix))).first()[0]
    return int(m) if m is not None else 0


def next_id(catalog: DataFrame, prefix: str = ID_PREFIX) -> DataFrame:
    """One row: the next free id, the prefix and the largest id number plus one."""
    m = F.coalesce(F.max(id_number(KEY, prefix)), F.lit(0))
    return catalog.agg(format_id(m + 1, prefix).alias("next_id"))


def id_requests(edits: DataFrame) -> DataFrame:
    """Insert requests that arrive without an id (an empty id is not missing)."""
    return edits.filter((F.col("op") == "insert") & F.col(KEY).isNull())


def allocate_ids(catalog: DataFrame, edits: DataFrame, scratch: str, prefix: str = ID_PREFIX) -> DataFrame:
    """Ids for insert requests without one: the r-th in request order gets M + r.

    M is the largest id number in the catalog. The numbering runs over
    range-partitioned requests, so the new ids are consecutive without
    funnelling the requests through one task.
    """
    m = max_id_number(catalog, prefix)
    wanted = id_requests(edits).select("request_id")
    numbered = number_rows(wanted, [F.col("request_id").asc()], "_r", scratch)
    return numbered.select("request_id", format_id(F.lit(m) + F.col("_r"), prefix).alias(KEY))


def with_allocated_ids(catalog: DataFrame, edits: DataFrame, scratch: str, prefix: str = ID_PREFIX) -> DataFrame:
    """All requests, with allocated ids filled into id-less inserts."""
    ids = allocate_ids(catalog, edits, scratch, prefix).withColumnRenamed(KEY, "_new_id")
    j = edits.join(ids, "request_id", "left")
    return j.withColumn(KEY, F.coalesce(F.col(KEY), F.col("_new_id"))).drop("_new_id")


def missing_fields(op: str = "op") -> F.Column:
    """Names of required fields a request lacks, in the order id, title, type, year.

    Inserts need an id, title and type (null or empty is missing; blanks are
    present) and a year (null is missing). Other requests need only an id
    (null is missing; empty is a valid id).
    """
    ins = F.col(op) == "insert"
    return F.array_compact(F.array(
        F.when(F.col(KEY).isNull() | (ins & (F.col(KEY) == "")), F.lit(KEY)),
        F.when(ins & _blank("title"), F.lit("title")),
        F.when(ins & _blank("type"), F.lit("type")),
        F.when(ins & F.col("release_year").isNull(), F.lit("release_year")),
    ))


def validate_required(edits: DataFrame) -> DataFrame:
    """Each request's missing fields and whether it is valid."""
    return edits.select("request_id", "op", missing_fields().alias("missing")).withColumn(
        "valid", F.size("missing") == 0)


def fill_defaults(edits: DataFrame, as_of: dt.date = dt.date(2026, 3, 5)) -> DataFrame:
    """Blank-form defaults for new-title requests.

    Empty text for null text fields, ``as_of`` for a missing or unreadable
    date, 0 for a missing year. The date is a parameter so reruns agree.
    """
    cols = []
    for c in TITLE_COLUMNS:
        if c == KEY:
            cols.append(F.col(c))
        elif c == "date_added":
            cols.append(F.coalesce(parse_iso_date(c), F.lit(as_of)).alias(c))
        elif c == "release_year":
            cols.append(F.coalesce(F.col(c), F.lit(0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
    return edits.filter(F.col("op") == "insert").select("request_id", *cols)


def existing_keys(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests whose key is already in the catalog (exact match)."""
    return edits.join(catalog.select(KEY), KEY, "left_semi").select("request_id", "op", KEY)
