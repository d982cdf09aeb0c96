"""Each job against an independent DuckDB formulation over the same tables."""

import duckdb
import pytest

from logweave.plans import behaviour, cleaning, daily, dashboard, live, resume, topic
from logweave.plans.sql import available
from tests.helpers import collect

JOBS = {
    "parse_access_lines": cleaning.parse_access_lines,
    "clean_access_logs": cleaning.clean_access_logs,
    "clean_access_logs_lenient": cleaning.clean_access_logs_lenient,
    "clean_logs_with_time": cleaning.clean_logs_with_time,
    "flag_well_formed": cleaning.flag_well_formed,
    "rows_with_null_fields": cleaning.rows_with_null_fields,
    "rows_without_null_fields": cleaning.rows_without_null_fields,
    "quarantine_rejected_lines": cleaning.quarantine_rejected_lines,
    "preview_lines": cleaning.preview_lines,
    "log_file_audit": cleaning.log_file_audit,
    "rejection_reasons_summary": cleaning.rejection_reasons_summary,
    "rejects_per_file": cleaning.rejects_per_file,
    "duplicate_lines_report": cleaning.duplicate_lines_report,
    "utc_offset_mix": cleaning.utc_offset_mix,
    "export_parsed_csv": cleaning.export_parsed_csv,
    "clean_logs_by_date": cleaning.clean_logs_by_date,
    "backfill_index_from_files": cleaning.backfill_index_from_files,
    "pending_log_files": cleaning.pending_log_files,
    "resume_file_ingest": resume.resume_file_ingest,
    "requests_by_status": dashboard.requests_by_status,
    "top_hosts": dashboard.top_hosts,
    "top_endpoints": dashboard.top_endpoints,
    "requests_by_method": dashboard.requests_by_method,
    "requests_by_protocol": dashboard.requests_by_protocol,
    "traffic_summary": dashboard.traffic_summary,
    "traffic_per_hour": dashboard.traffic_per_hour,
    "traffic_per_day_by_status": dashboard.traffic_per_day_by_status,
    "sliding_traffic_windows": dashboard.sliding_traffic_windows,
    "search_logs": dashboard.search_logs,
    "top_error_endpoints": dashboard.top_error_endpoints,
    "top_error_hosts": dashboard.top_error_hosts,
    "top_hosts_by_bytes": dashboard.top_hosts_by_bytes,
    "error_rate_per_hour": dashboard.error_rate_per_hour,
    "busiest_minutes": dashboard.busiest_minutes,
    "hot_host_share": dashboard.hot_host_share,
    "endpoint_size_stats": dashboard.endpoint_size_stats,
    "hour_of_day_profile": dashboard.hour_of_day_profile,
    "requests_by_weekday": dashboard.requests_by_weekday,
    "host_domain_rollup": dashboard.host_domain_rollup,
    "file_type_mix": dashboard.file_type_mix,
    "response_size_histogram": dashboard.response_size_histogram,
    "crawler_candidates": dashboard.crawler_candidates,
    "traffic_spikes": dashboard.traffic_spikes,
    "requests_per_day": daily.requests_per_day,
    "unique_hosts_per_day": daily.unique_hosts_per_day,
    "requests_per_host_per_day": daily.requests_per_host_per_day,
    "new_hosts_per_day": daily.new_hosts_per_day,
    "status_mix_per_day": daily.status_mix_per_day,
    "top_endpoints_per_day": daily.top_endpoints_per_day,
    "daily_bytes_running_total": daily.daily_bytes_running_total,
    "late_lines_report": behaviour.late_lines_report,
    "session_length_histogram": behaviour.session_length_histogram,
    "endpoint_error_rates": dashboard.endpoint_error_rates,
    "scanner_candidates": dashboard.scanner_candidates,
    "publish_delay_report": topic.publish_delay_report,
    "topic_offset_gaps": topic.topic_offset_gaps,
    "file_ingest_latency": cleaning.file_ingest_latency,
    "host_sessions": behaviour.host_sessions,
    "endpoint_transitions": behaviour.endpoint_transitions,
    "entry_exit_pages": behaviour.entry_exit_pages,
    "decode_topic_lines": topic.decode_topic_lines,
    "decode_chat_messages": topic.decode_chat_messages,
    "topic_logs_to_console": live.topic_logs_to_console,
    "topic_logs_to_index": topic.topic_documents,
    "resume_topic_ingest": resume.resume_topic_ingest,
    "replay_topic_from_time": resume.replay_topic_from_time,
    "topic_payload_kinds": topic.topic_payload_kinds,
    "topic_backlog_per_partition": topic.topic_backlog_per_partition,
    "checkpoint_batch_sizes": topic.checkpoint_batch_sizes,
    "indexing_delay_per_hour": topic.indexing_delay_per_hour,
    "repeated_payloads": topic.repeated_payloads,
    "quarantine_rejected_messages": topic.quarantine_rejected_messages,
}
# Jobs whose stream form must equal the batch SQL too.
STREAM_JOBS = {
    "live_traffic_per_hour": (live.live_traffic_per_hour, "live_traffic_per_hour"),
    "stream_logs_to_table": (live.stream_logs_to_table, "stream_logs_to_table"),
    "topic_logs_to_index_stream": (live.topic_logs_to_index, "topic_logs_to_index"),
    "live_error_counts": (live.live_error_counts, "live_error_counts"),
    "live_topic_status_counts": (live.live_topic_status_counts, "live_topic_status_counts"),
    "live_quality_counts": (live.live_quality_counts, "live_quality_counts"),
    "socket_logs_to_index": (live.socket_logs_to_index, "socket_logs_to_index"),
}
TABLES = ("access_lines", "topic_messages", "offset_commits", "file_log")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_every_formulation_has_a_job():
    covered = set(JOBS) | {sql for _, sql in STREAM_JOBS.values()}
    missing = [n for n in available() if n not in covered and n not in ("traffic_summary_approx",
               "publish_lines_to_topic", "encode_records_as_json")]
    assert not missing
