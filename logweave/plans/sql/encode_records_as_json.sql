SELECT line_id, encode(to_json({'host': host, 'timestamp': "timestamp", 'method': method, 'endpoint': endpoint,
                                'protocol': protocol, 'status': status, 'content_size': content_size})) AS value
FROM {clean_logs_with_time}
