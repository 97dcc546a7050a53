WITH {{feed_records}}, {{typed}},
marked AS (
    SELECT customer_id, sent_at, pos,
        sent_at > lag(sent_at) OVER (PARTITION BY customer_id ORDER BY sent_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM typed JOIN records USING (pos) WHERE customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY sent_at) AS session_no
    FROM marked
)
SELECT customer_id, min(sent_at) AS session_start, max(sent_at) AS session_end,
    count(*) AS records, min(pos) AS first_arrival_no
FROM numbered GROUP BY customer_id, session_no
