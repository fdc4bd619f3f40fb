"""Every named job of the library, each a function of (spark, data_dir) -> DataFrame.

`data_dir` is a folder holding the input tables as `<name>.parquet`. Jobs that write
(snapshots, quarantine tables) put their output under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagmerge.plans import audiences, device_keys, device_loads, device_reports, device_requests, feed_history, feed_reports, songs, students

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "read_parquet_feed": feed_reports.read_parquet_feed,
    "normalize_feed_ids": feed_reports.normalize_feed_ids,
    "split_feed_tags": feed_reports.split_feed_tags,
    "prepare_feed": feed_reports.prepare_feed,
    "to_records": feed_reports.to_records,
    "feed_tag_sets": device_loads.feed_tag_sets,
    "preview_feed": feed_reports.preview_feed,
    "validate_feed": feed_reports.validate_feed,
    "validate_json_feed": feed_reports.validate_json_feed,
    "count_feed_records": feed_reports.count_feed_records,
    "merged_feed_keys": feed_reports.merged_feed_keys,
    "feed_daily_volume": feed_reports.feed_daily_volume,
    "load_feed_upsert": device_loads.load_feed_upsert,
    "load_feed_upsert_incremental": device_loads.load_feed_upsert_incremental,
    "load_feed_without_order": device_loads.load_feed_without_order,
    "load_feed_append": device_loads.load_feed_append,
    "load_feed_remove": device_loads.load_feed_remove,
    "load_feed_overwrite": device_loads.load_feed_overwrite,
    "load_feed_upsert_by_event_time": device_loads.load_feed_upsert_by_event_time,
    "load_json_feed_upsert": device_loads.load_json_feed_upsert,
    "load_json_feed_append": device_loads.load_json_feed_append,
    "load_json_feed_remove": device_loads.load_json_feed_remove,
    "load_json_feed_overwrite": device_loads.load_json_feed_overwrite,
    "create_device_table": device_loads.create_device_table,
    "snapshot_diff": device_loads.snapshot_diff,
    "replay_daily_loads": device_loads.replay_daily_loads,
    "export_to_keyed_store": device_loads.export_to_keyed_store,
    "erase_listed_devices": device_keys.erase_listed_devices,
    "unify_device_keys": device_keys.unify_device_keys,
    "profile_id_lists": audiences.profile_id_lists,
    "tag_overlap": audiences.tag_overlap,
    "answer_access_requests": device_requests.answer_access_requests,
    "channel_contribution": feed_history.channel_contribution,
    "device_tag_history": feed_history.device_tag_history,
    "expire_stale_tags": feed_history.expire_stale_tags,
    "lookalike_devices": audiences.lookalike_devices,
    "refresh_playlists": songs.refresh_playlists,
    "save_snapshot": device_reports.save_snapshot,
    "point_lookup": device_reports.point_lookup,
    "select_devices_by_os": device_reports.select_devices_by_os,
    "tag_count": device_reports.tag_count,
    "preview_device_table": device_reports.preview_device_table,
    "device_table_summary": device_reports.device_table_summary,
    "unreachable_device_keys": device_reports.unreachable_device_keys,
    "tag_audience": device_reports.tag_audience,
    "filter_short_ids": device_reports.filter_short_ids,
    "normalize_lookup_ids": device_reports.normalize_lookup_ids,
    "count_id_lines": device_reports.count_id_lines,
    "bulk_lookup_after_append": device_reports.bulk_lookup_after_append,
    "lookup_miss_report": device_reports.lookup_miss_report,
    "apply_student_batch": students.apply_student_batch,
    "validate_student_changes": students.validate_student_changes,
    "insert_students": students.insert_students,
    "update_students": students.update_students,
    "delete_students": students.delete_students,
    "delete_student_cells": students.delete_student_cells,
    "truncate_and_insert_students": students.truncate_and_insert_students,
    "select_students_by_name": students.select_students_by_name,
    "add_student_email": students.add_student_email,
    "drop_student_phone": students.drop_student_phone,
    "create_song_table": songs.create_song_table,
    "collect_song_tags": songs.collect_song_tags,
    "upsert_playlists": songs.upsert_playlists,
    "save_word_tuples": songs.save_word_tuples,
}

_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def expected_sql(name: str) -> str | None:
    """DuckDB SQL stating what job `name` returns over the same tables, if there is one."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
