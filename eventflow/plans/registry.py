"""Name -> job function, for the command line and the test-suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.plans import actions, app_events, io_jobs, live, page_events, text, topics, users

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # landed page-event lines
    "sliding_event_count": page_events.sliding_event_count,
    "page_line_validation": page_events.page_line_validation,
    "line_split_fields": page_events.line_split_fields,
    "transform_double": page_events.transform_double,
    "page_hourly_totals": page_events.page_hourly_totals,
    "page_duration_quantiles": page_events.page_duration_quantiles,
    "window_reduce": page_events.window_reduce,
    "window_apply": page_events.window_apply,
    "running_sum": page_events.running_sum,
    "window_all_count_tumbling": page_events.window_all_count_tumbling,
    "window_all_count_sliding": page_events.window_all_count_sliding,
    "window_keyed_count_tumbling": page_events.window_keyed_count_tumbling,
    "window_keyed_count_sliding": page_events.window_keyed_count_sliding,
    "watermark_audit": page_events.watermark_audit,
    "late_event_drop": page_events.late_event_drop,
    # app event log
    "window_counts_no_watermark": app_events.window_counts_no_watermark,
    "window_all_event_tumbling": app_events.window_all_event_tumbling,
    "window_all_event_sliding": app_events.window_all_event_sliding,
    "window_all_event_session": app_events.window_all_event_session,
    "window_all_proc_tumbling": app_events.window_all_proc_tumbling,
    "window_all_proc_sliding": app_events.window_all_proc_sliding,
    "window_all_proc_session": app_events.window_all_proc_session,
    "window_keyed_event_tumbling": app_events.window_keyed_event_tumbling,
    "window_keyed_event_sliding": app_events.window_keyed_event_sliding,
    "window_keyed_event_session": app_events.window_keyed_event_session,
    "window_keyed_proc_tumbling": app_events.window_keyed_proc_tumbling,
    "window_keyed_proc_sliding": app_events.window_keyed_proc_sliding,
    "window_keyed_proc_session": app_events.window_keyed_proc_session,
    "user_session_summary": app_events.user_session_summary,
    "watermark_min_lanes": app_events.watermark_min_lanes,
    "lateness_by_lane_hour": app_events.lateness_by_lane_hour,
    "event_log_route": app_events.event_log_route,
    "key_by_partition": app_events.key_by_partition,
    "proc_session_idle_close": app_events.proc_session_idle_close,
    "app_event_first_arrivals": app_events.app_event_first_arrivals,
    "app_event_load": app_events.app_event_load,
    "page_line_first_landing": page_events.page_line_first_landing,
    "ingest_lag_by_lane_hour": app_events.ingest_lag_by_lane_hour,
    # action and profile line streams
    "action_profile_window_join": actions.action_profile_window_join,
    "action_profile_cogroup": actions.action_profile_cogroup,
    "action_profile_window_left_join": actions.action_profile_window_left_join,
    "action_profile_enrich_asof": actions.action_profile_enrich_asof,
    "action_profile_lookup": actions.action_profile_lookup,
    "profile_state_final": actions.profile_state_final,
    "action_parse_tap": actions.action_parse_tap,
    "action_keyed_upper": actions.action_keyed_upper,
    "connect_co_map": actions.connect_co_map,
    "union_prefix": actions.union_prefix,
    "stamp_processing_time": actions.stamp_processing_time,
    # watched text files and user lines
    "word_count": text.word_count,
    "word_count_jdbc_upsert": text.word_count_jdbc_upsert,
    "word_count_kv_upsert": text.word_count_kv_upsert,
    "line_stream_words": text.line_stream_words,
    "file_watch_reemit": text.file_watch_reemit,
    "user_info_upper": text.user_info_upper,
    # topic records
    "kafka_lines_read": topics.kafka_lines_read,
    "kafka_sliding_event_count": topics.kafka_sliding_event_count,
    "kafka_word_count": topics.kafka_word_count,
    "kafka_lines_write": topics.kafka_lines_write,
    "kafka_start_offsets": topics.kafka_start_offsets,
    "kafka_bounded_backfill": topics.kafka_bounded_backfill,
    # reports about users, sessions and pages
    "user_daily_activity": users.user_daily_activity,
    "ad_funnel_daily": users.ad_funnel_daily,
    "page_transitions": users.page_transitions,
    "friend_suggestions": users.friend_suggestions,
    "user_top_pages": users.user_top_pages,
    "user_retention_daily": users.user_retention_daily,
    "peak_concurrent_users": users.peak_concurrent_users,
    "user_return_forecast": users.user_return_forecast,
    # raw tables read as streams
    "window_keyed_event_sliding_stream": live.window_keyed_event_sliding_stream,
    "user_activity_digest": live.user_activity_digest,
    "page_topic_ingest": live.page_topic_ingest,
    "hourly_report_live": live.hourly_report_live,
    "profile_dimension_history": live.profile_dimension_history,
    # user-defined sources and sinks
    "sink_text_labeled": io_jobs.sink_text_labeled,
    "sink_partition_tagged": io_jobs.sink_partition_tagged,
}
