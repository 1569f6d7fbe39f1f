"""Keyed mutations of the catalog from a table of requests.

Each operator takes the catalog and the request table and returns the next
catalog and one outcome per request: ``inserted``, ``replaced``, ``deleted``,
``exists``, ``not_found``, ``rejected`` or ``superseded``.

The single-kind operators (upsert, insert-if-absent, replace, delete) judge
every request against the catalog as given; of several requests for one key
only the latest takes effect. ``edit_batch`` instead applies mixed requests
in arrival order, each seeing the catalog as the earlier ones left it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlewave.functions.conform import parse_iso_date
from titlewave.operators.catalog import missing_fields, with_allocated_ids
from titlewave.operators.ordered import integer_buckets, last_before
from titlewave.schema import KEY, PAYLOAD, TITLE_COLUMNS

INSERTED = "inserted"
REPLACED = "replaced"
DELETED_OUTCOME = "deleted"
EXISTS = "exists"
NOT_FOUND = "not_found"
REJECTED = "rejected"
SUPERSEDED = "superseded"


def typed_payload() -> list[Column]:
    """A request's stored row: date from ``yyyy-MM-dd`` text, null year as 0, text as is."""
    cols = []
    for c in TITLE_COLUMNS:
        if c == "date_added":
            cols.append(parse_iso_date(c).alias(c))
        elif c == "release_year":
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return cols


def _presence(catalog: DataFrame) -> DataFrame:
    return catalog.select(KEY, F.lit(True).alias("_present"))


def _annotate(requests: DataFrame, catalog: DataFrame, eligible: Column) -> DataFrame:
    """Adds ``_eff`` (the latest eligible request for its key) and ``_present``."""
    r = requests.withColumn("_elig", eligible & F.col(KEY).isNotNull())
    latest = r.filter("_elig").groupBy(KEY).agg(F.max("request_id").alias("_latest"))
    # Requests without a key match nothing; kept out of the joins, they can't gather in one task.
    unnamed = r.filter(F.col(KEY).isNull())
    r = r.filter(F.col(KEY).isNotNull()).join(latest, KEY, "left").join(_presence(catalog), KEY, "left")
    r = r.unionByName(unnamed, allowMissingColumns=True)
    return (r.withColumn("_eff", F.col("_elig") & (F.col("request_id") == F.col("_latest")))
            .withColumn("_present", F.coalesce(F.col("_present"), F.lit(False))))


def _outcomes(r: DataFrame, outcome: Column) -> DataFrame:
    return r.select("request_id", KEY, outcome.alias("outcome"))


def upsert_rows(catalog: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create-or-overwrite: the latest request per key stores its row."""
    r = _annotate(edits.filter(F.col("op") == "upsert"), catalog, F.lit(True))
    outcome = (F.when(F.col(KEY).isNull(), F.lit(REJECTED))
               .when(~F.col("_eff"), F.lit(SUPERSEDED))
               .when(F.col("_present"), F.lit(REPLACED))
               .otherwise(F.lit(INSERTED)))
    rows = r.filter("_eff").select(*typed_payload())
    nxt = catalog.select(*TITLE_COLUMNS).join(rows.select(KEY), KEY, "left_anti").unionByName(rows)
    return nxt, _outcomes(r, outcome)


def insert_if_absent(catalog: DataFrame, edits: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Create-only: valid requests for absent keys insert; ids are allocated first."""
    req = with_allocated_ids(catalog, edits.filter(F.col("op") == "insert"), scratch)
    valid = F.size(missing_fields()) == 0
    r = _annotate(req.withColumn("_valid", valid), catalog, F.col("_valid"))
    outcome = (F.when(~F.col("_valid"), F.lit(REJECTED))
               .when(~F.col("_eff"), F.lit(SUPERSEDED))
               .when(F.col("_present"), F.lit(EXISTS))
               .otherwise(F.lit(INSERTED)))
    out = _outcomes(r, outcome)
    rows = r.filter(F.col("_eff") & ~F.col("_present")).select(*typed_payload())
    return catalog.select(*TITLE_COLUMNS).unionByName(rows), out


def replace_existing(catalog: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite-only: the latest request for a present key replaces every column, nulls included."""
    r = _annotate(edits.filter(F.col("op") == "replace"), catalog, F.lit(True))
    outcome = (F.when(F.col(KEY).isNull(), F.lit(REJECTED))
               .when(~F.col("_eff"), F.lit(SUPERSEDED))
               .when(F.col("_present"), F.lit(REPLACED))
               .otherwise(F.lit(NOT_FOUND)))
    rows = r.filter(F.col("_eff") & F.col("_present")).select(*typed_payload())
    nxt = catalog.select(*TITLE_COLUMNS).join(rows.select(KEY), KEY, "left_anti").unionByName(rows)
    return nxt, _outcomes(r, outcome)


def delete_existing(catalog: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hard delete of present keys."""
    r = _annotate(edits.filter(F.col("op") == "delete"), catalog, F.lit(True))
    outcome = (F.when(F.col(KEY).isNull(), F.lit(REJECTED))
               .when(~F.col("_eff"), F.lit(SUPERSEDED))
               .when(F.col("_present"), F.lit(DELETED_OUTCOME))
               .otherwise(F.lit(NOT_FOUND)))
    gone = r.filter(F.col("_eff") & F.col("_present")).select(KEY)
    return catalog.select(*TITLE_COLUMNS).join(gone, KEY, "left_anti"), _outcomes(r, outcome)


def edit_batch(catalog: DataFrame, edits: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Apply mixed requests in request order: ``(next_catalog, outcomes)``.

    Whether a key is present before a request depends only on the latest
    earlier request that sets presence (an upsert or a valid insert makes it
    present, a delete absent), or on the catalog when there is none. That is
    a carried value within the key, computed by a bucketed ordered scan, so
    even a key with a large share of the requests is spread over many tasks.
    The final row of a present key is the latest stored request row, else the
    catalog row.
    """
    req = with_allocated_ids(catalog, edits, scratch)
    op = F.col("op")
    valid_insert = (op == "insert") & (F.size(missing_fields()) == 0)
    keyed = req.filter(F.col(KEY).isNotNull()).withColumn("_vi", valid_insert)
    setter = (F.when(op == "upsert", F.lit(True)).when(F.col("_vi"), F.lit(True))
              .when(op == "delete", F.lit(False)))
    keyed = keyed.withColumn("_set", setter)
    keyed = last_before(keyed, [KEY], ["request_id"], integer_buckets("request_id"),
                        F.col("_set"), "_prev_set")
    keyed = keyed.join(_presence(catalog), KEY, "left")
    present = F.coalesce(F.col("_prev_set"), F.col("_present"), F.lit(False))
    outcome = (
        F.when(op == "upsert", F.when(present, F.lit(REPLACED)).otherwise(F.lit(INSERTED)))
        .when(op == "insert", F.when(~F.col("_vi"), F.lit(REJECTED))
              .when(present, F.lit(EXISTS)).otherwise(F.lit(INSERTED)))
        .when(op == "replace", F.when(present, F.lit(REPLACED)).otherwise(F.lit(NOT_FOUND)))
        .when(op == "delete", F.when(present, F.lit(DELETED_OUTCOME)).otherwise(F.lit(NOT_FOUND)))
        .otherwise(F.lit(REJECTED))
    )
    keyed = keyed.withColumn("outcome", outcome)
    unkeyed = req.filter(F.col(KEY).isNull()).select("request_id", KEY, F.lit(REJECTED).alias("outcome"))
    outcomes = keyed.select("request_id", KEY, "outcome").unionByName(unkeyed)

    stores = F.col("outcome").isin(INSERTED, REPLACED)
    row = F.struct(*typed_payload()[1:])
    fin = keyed.groupBy(KEY).agg(
        F.max_by(F.col("_set"), F.when(F.col("_set").isNotNull(), F.col("request_id"))).alias("_last_set"),
        F.max_by(row, F.when(stores, F.col("request_id"))).alias("_row"),
        F.max("_present").alias("_in_cat"),
    )
    final_present = F.coalesce(F.col("_last_set"), F.col("_in_cat"), F.lit(False))
    cat = catalog.select(*TITLE_COLUMNS)
    touched = fin.filter(final_present).join(
        cat.select(KEY, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_old")), KEY, "left")
    pick = F.coalesce(F.col("_row"), F.col("_old"))
    touched_rows = touched.select(KEY, *[pick.getField(c).alias(c) for c in PAYLOAD])
    untouched = cat.join(fin.select(KEY), KEY, "left_anti")
    return untouched.unionByName(touched_rows), outcomes
