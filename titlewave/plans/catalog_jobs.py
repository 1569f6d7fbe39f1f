"""Catalog jobs: reads, request checks, id allocation, mutations, import and publication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.functions import ids as idf
from titlewave.operators import catalog as cat_ops
from titlewave.operators import mutations
from titlewave.plans import common
from titlewave.schema import KEY, PAYLOAD
from titlewave.sources import catalog as cat_src
from titlewave.sources.tables import read_table


def catalog_list_view(spark: SparkSession, tables: str) -> DataFrame:
    """Id, title and type of every title, values as stored."""
    return cat_ops.list_view(common.catalog(spark, tables))


def catalog_detail_view(spark: SparkSession, tables: str) -> DataFrame:
    """Every column of every title, values as stored."""
    return cat_ops.detail_view(common.catalog(spark, tables))


def catalog_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows for every key named in the edit requests, with ``found``."""
    return cat_ops.lookup(common.catalog(spark, tables), common.edits(spark, tables))


def catalog_missing_required(spark: SparkSession, tables: str) -> DataFrame:
    """Titles lacking a title, a type or a year."""
    return cat_ops.missing_required(common.catalog(spark, tables))


def id_sort_key(spark: SparkSession, tables: str) -> DataFrame:
    """Every id with the number formed by all its digits."""
    return common.catalog(spark, tables).select(KEY, idf.id_sort_key(KEY).alias("sort_key"))


def id_number(spark: SparkSession, tables: str) -> DataFrame:
    """Every id with its allocation number."""
    return common.catalog(spark, tables).select(KEY, idf.id_number(KEY).alias("id_number"))


def natural_sort(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The catalog in natural id order (``s2`` before ``s10``) with positions 1..n."""
    folder = common.out_folder(spark, "natural_sort", out)
    return cat_ops.natural_sort(common.catalog(spark, tables), f"{folder}/numbered")


def catalog_page(spark: SparkSession, tables: str, page: int = 0, size: int = 100,
                 out: str | None = None) -> DataFrame:
    """One zero-based page of the catalog in natural id order."""
    folder = common.out_folder(spark, "catalog_page", out)
    return cat_ops.page(common.catalog(spark, tables), page, size, f"{folder}/numbered")


def catalog_page_totals(spark: SparkSession, tables: str, size: int = 100) -> DataFrame:
    """Total rows and pages of the catalog for a page size."""
    return cat_ops.page_totals(common.catalog(spark, tables), size)


def next_show_id(spark: SparkSession, tables: str) -> DataFrame:
    """The next id the catalog would hand out."""
    return cat_ops.next_id(common.catalog(spark, tables))


def allocate_ids(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """New consecutive ids for insert requests that arrive without one."""
    folder = common.out_folder(spark, "allocate_ids", out)
    return cat_ops.allocate_ids(common.catalog(spark, tables), common.edits(spark, tables),
                                f"{folder}/numbered")


def validate_required(spark: SparkSession, tables: str) -> DataFrame:
    """Every request's missing required fields."""
    return cat_ops.validate_required(common.edits(spark, tables))


def fill_defaults(spark: SparkSession, tables: str, as_of: dt.date = dt.date(2026, 3, 5)) -> DataFrame:
    """New-title requests with blank-form defaults filled in."""
    return cat_ops.fill_defaults(common.edits(spark, tables), as_of)


def existing_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Requests whose key already exists in the catalog."""
    return cat_ops.existing_keys(common.edits(spark, tables), common.catalog(spark, tables))


def _write_catalog(nxt: DataFrame, folder: str) -> str:
    path = f"{folder}/catalog"
    nxt.write.mode("errorifexists").parquet(path)
    return path


def _mutation(spark: SparkSession, tables: str, name: str, op, out: str | None, **kw) -> DataFrame:
    folder = common.out_folder(spark, name, out)
    nxt, outcomes = op(common.catalog(spark, tables), common.edits(spark, tables), **kw)
    _write_catalog(nxt, folder)
    return outcomes


def upsert_rows(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply create-or-overwrite requests; writes the next catalog, returns outcomes."""
    return _mutation(spark, tables, "upsert_rows", mutations.upsert_rows, out)


def insert_if_absent(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply create-only requests; writes the next catalog, returns outcomes."""
    folder = common.out_folder(spark, "insert_if_absent", out)
    return _mutation(spark, tables, "insert_if_absent", mutations.insert_if_absent, folder,
                     scratch=f"{folder}/numbered")


def replace_existing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply overwrite-only requests; writes the next catalog, returns outcomes."""
    return _mutation(spark, tables, "replace_existing", mutations.replace_existing, out)


def delete_existing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Apply delete requests; writes the next catalog, returns outcomes."""
    return _mutation(spark, tables, "delete_existing", mutations.delete_existing, out)


def edit_batch(spark: SparkSession, tables: str, out: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """Apply all requests in arrival order; writes the next catalog.

    Returns ``(next_catalog, outcomes, folder)``; the catalog is read back from
    its written copy, never from the table being read.
    """
    folder = common.out_folder(spark, "catalog_edit_batch", out)
    nxt, outcomes = mutations.edit_batch(common.catalog(spark, tables), common.edits(spark, tables),
                                         f"{folder}/numbered")
    path = _write_catalog(nxt, folder)
    return spark.read.parquet(path), outcomes, folder


def catalog_edit_batch(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The catalog after a day's requests applied in arrival order."""
    return edit_batch(spark, tables, out)[0]


def edit_outcomes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The outcome of every request in the in-order batch run."""
    folder = common.out_folder(spark, "edit_outcomes", out)
    _, outcomes = mutations.edit_batch(common.catalog(spark, tables), common.edits(spark, tables),
                                       f"{folder}/numbered")
    return outcomes


def _raw_import(spark: SparkSession, tables: str, csv_path: str | None) -> DataFrame:
    if csv_path:
        return cat_src.read_import_csv(spark, csv_path)
    return read_table(spark, tables, "title_import")


def csv_import_catalog(spark: SparkSession, tables: str, csv_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Load the import file into a typed catalog; writes it and the quarantined rows."""
    folder = common.out_folder(spark, "csv_import_catalog", out)
    raw = _raw_import(spark, tables, csv_path)
    cat_src.import_rejects(raw).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    path = _write_catalog(cat_src.import_catalog(raw), folder)
    return spark.read.parquet(path)


def import_rejects(spark: SparkSession, tables: str, csv_path: str | None = None) -> DataFrame:
    """Import rows without a key, with the reason."""
    return cat_src.import_rejects(_raw_import(spark, tables, csv_path))


def import_duplicate_keys(spark: SparkSession, tables: str, csv_path: str | None = None) -> DataFrame:
    """Keys on two or more import rows, with the number of distinct contents."""
    raw = _raw_import(spark, tables, csv_path).filter(~cat_src.missing_key())
    content = F.struct(*[F.col(c) for c in PAYLOAD])
    versions = raw.groupBy(KEY, content.alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(KEY).agg(F.sum("_n").cast("long").alias("n_rows"),
                                      F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


def snapshot_publish(spark: SparkSession, tables: str, snapshot_id: int = 13,
                     out: str | None = None) -> DataFrame:
    """The catalog as one snapshot of keyed JSON messages; writes them to a feed folder."""
    folder = common.out_folder(spark, "snapshot_publish", out)
    msgs = cat_src.publish_messages(common.catalog(spark, tables), snapshot_id)
    cat_src.write_messages(msgs, f"{folder}/feed", f"{folder}/numbered")
    return msgs
