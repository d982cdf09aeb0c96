SELECT * FROM {traffic_summary}
