WITH {{star_references}}
SELECT table_name, key_1, key_2, count(*) AS referring_rows
FROM refs ANTI JOIN members USING (table_name, key_1, key_2)
WHERE key_1 || key_2 IS NOT NULL
GROUP BY ALL
