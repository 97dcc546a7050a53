WITH {{message_records}}
SELECT pos AS msg_offset, * EXCLUDE pos FROM records
