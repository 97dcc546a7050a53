-- records: the decoded messages of the topic, with their offset as pos.
{{parsed_messages}},
documents AS (SELECT msg_offset AS pos, doc FROM parsed WHERE doc IS NOT NULL),
{{document_records}}
