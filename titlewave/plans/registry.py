"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from titlewave.plans import catalog_jobs, change_jobs, feed_jobs, message_jobs

JOBS = {
    "delete_existing": catalog_jobs.delete_existing,
    "catalog_edit_batch": catalog_jobs.catalog_edit_batch,
    "edit_outcomes": catalog_jobs.edit_outcomes,
    "suppress_repeats": message_jobs.suppress_repeats,
    "latest_notification": message_jobs.latest_notification,
    "getlatest_replies": message_jobs.getlatest_replies,
    "subscribers_load": message_jobs.subscribers_load,
    "subscriber_rejects": message_jobs.subscriber_rejects,
    "subscribe": message_jobs.subscribe,
    "csv_import_catalog": catalog_jobs.csv_import_catalog,
    "import_rejects": catalog_jobs.import_rejects,
    "import_duplicate_keys": catalog_jobs.import_duplicate_keys,
    "snapshot_publish": catalog_jobs.snapshot_publish,
    "catalog_lookup": catalog_jobs.catalog_lookup,
    "catalog_list_view": catalog_jobs.catalog_list_view,
    "natural_sort": catalog_jobs.natural_sort,
    "catalog_page": catalog_jobs.catalog_page,
    "catalog_page_totals": catalog_jobs.catalog_page_totals,
    "catalog_missing_required": catalog_jobs.catalog_missing_required,
    "snapshot_diff": change_jobs.snapshot_diff,
    "snapshot_diff_compat": change_jobs.snapshot_diff_compat,
    "detect_inserts": change_jobs.detect_inserts,
    "detect_updates": change_jobs.detect_updates,
    "detect_deletes": change_jobs.detect_deletes,
    "update_changed_columns": change_jobs.update_changed_columns,
    "bootstrap_state": change_jobs.bootstrap_state,
    "state_upsert": change_jobs.state_upsert,
    "catalog_state_diff": change_jobs.catalog_state_diff,
    "feed_change_log": change_jobs.feed_change_log,
    "id_sort_key": catalog_jobs.id_sort_key,
    "id_number": catalog_jobs.id_number,
    "next_show_id": catalog_jobs.next_show_id,
    "allocate_ids": catalog_jobs.allocate_ids,
    "validate_required": catalog_jobs.validate_required,
    "fill_defaults": catalog_jobs.fill_defaults,
    "existing_keys": catalog_jobs.existing_keys,
    "upsert_rows": catalog_jobs.upsert_rows,
    "insert_if_absent": catalog_jobs.insert_if_absent,
    "replace_existing": catalog_jobs.replace_existing,
    "catalog_detail_view": catalog_jobs.catalog_detail_view,
    "tombstone_report": change_jobs.tombstone_report,
    "subscribers_save": message_jobs.subscribers_save,
    "title_change_history": change_jobs.title_change_history,
    "ledger_from_history": message_jobs.ledger_from_history,
    "delivery_counts": message_jobs.delivery_counts,
    "feed_decode": feed_jobs.feed_decode,
    "feed_parse": feed_jobs.feed_parse,
    "feed_rejects": feed_jobs.feed_rejects,
    "feed_conform": feed_jobs.feed_conform,
    "feed_batch_counts": feed_jobs.feed_batch_counts,
    "feed_dedup_latest": feed_jobs.feed_dedup_latest,
    "late_feed_messages": feed_jobs.late_feed_messages,
    "snapshot_key_conflicts": feed_jobs.snapshot_key_conflicts,
    "snapshot_key_count_approx": feed_jobs.snapshot_key_count_approx,
    "snapshot_titles": feed_jobs.snapshot_titles,
    "change_counts": change_jobs.change_counts,
    "state_conform": change_jobs.state_conform,
    "state_live_rows": change_jobs.state_live_rows,
    "replayed_state": change_jobs.replayed_state,
    "title_versions": change_jobs.title_versions,
    "state_migrate": change_jobs.state_migrate,
    "late_snapshot_records": feed_jobs.late_snapshot_records,
}
