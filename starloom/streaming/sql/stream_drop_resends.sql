SELECT msg_offset, sent_at, payload FROM topic_messages WHERE payload <> ''
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY payload)
