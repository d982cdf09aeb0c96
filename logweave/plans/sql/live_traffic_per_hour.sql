SELECT * FROM {traffic_per_hour}
