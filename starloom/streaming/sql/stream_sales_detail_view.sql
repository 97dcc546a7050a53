WITH {{feed_records}}, {{offers}}
{{loaded_sales_detail}}
