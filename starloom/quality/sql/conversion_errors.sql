WITH {{feed_records}}, {{typed}}, {{invalid_values}}
SELECT pos AS arrival_no, field_name, raw_value, target_type, reason FROM invalid_values
