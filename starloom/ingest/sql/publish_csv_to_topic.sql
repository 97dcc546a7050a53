WITH {{csv_records}}
SELECT * EXCLUDE pos FROM records
