-- records: each arrival of the decoded feed once, with its order as pos.
records AS (SELECT DISTINCT arrival_no AS pos, * EXCLUDE (arrival_no) FROM raw_records)
