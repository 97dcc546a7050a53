WITH {{feed_records}}, {{typed}}
SELECT pos AS arrival_no, * EXCLUDE pos FROM typed
