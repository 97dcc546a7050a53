-- records: the fields of numbered(pos, number, header, cells), with the number as the sale id.
documents AS (
    SELECT pos, to_json(map(
        header || ['global_sale_id'], list_resize(cells, len(header)) || [number::TEXT])) AS doc
    FROM numbered
),
{{document_records}}
