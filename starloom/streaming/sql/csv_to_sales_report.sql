WITH {{csv_records}}, {{offers}}
{{loaded_sales_detail}}
