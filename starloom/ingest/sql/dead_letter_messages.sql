WITH {{parsed_messages}}
SELECT msg_offset, sent_at, payload,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
         WHEN json_valid(payload) THEN 'not_object' ELSE 'malformed' END AS reason
FROM parsed WHERE doc IS NULL
