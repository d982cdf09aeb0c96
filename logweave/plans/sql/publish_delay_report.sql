SELECT CAST(floor((epoch_us(msg_time) - epoch_us(event_time)) / 3600000000) AS BIGINT) AS delay_hours,
       count(*) AS messages, count(*) / sum(count(*)) OVER ()::DOUBLE AS share
FROM (
  SELECT msg_time,
         local_ts - (CASE WHEN off_sign = '-' THEN -1 ELSE 1 END)
                    * to_seconds(CAST(substr(off_txt, 1, 2) AS INTEGER) * 3600 + CAST(substr(off_txt, 3, 2) AS INTEGER) * 60) AS event_time
  FROM (SELECT m.*, m."timestamp" AS msg_time FROM {_message_checks} m) x
  WHERE line IS NOT NULL AND NOT failed
)
GROUP BY 1
