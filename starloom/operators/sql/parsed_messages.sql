-- parsed: every message, with its payload as doc if that is a JSON object.
parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM topic_messages
)
