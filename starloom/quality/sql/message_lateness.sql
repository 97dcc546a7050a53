WITH lags AS (SELECT max(sent_at) OVER (ORDER BY msg_offset) - sent_at AS behind FROM topic_messages)
SELECT delay_seconds,
    (SELECT count(*) FROM lags WHERE behind > to_seconds(delay_seconds)) AS late_messages,
    (SELECT count(*) FROM lags) AS messages
FROM unnest([0, 60, 600, 3600, 21600, 86400, 259200]) delays(delay_seconds)
