WITH {{feed_records}}, {{record_fields}},
counted AS (
    SELECT field_name, value, count(*) AS n
    FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (pos, sent_at)) INTO NAME field_name VALUE value)
    GROUP BY ALL
)
SELECT field_name, ((SELECT count(*) FROM records) - coalesce(sum(n), 0))::BIGINT AS null_values,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_values,
    count(*) FILTER (value <> '') AS distinct_values,
    (max(length(value)) FILTER (value <> ''))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM record_fields LEFT JOIN counted USING (field_name)
GROUP BY field_name
