WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        texts(is_item, id, text)
),
widths AS (SELECT DISTINCT least(10, len(words)) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[at_word:at_word + width - 1], ' ') FOR at_word IN range(1, len(words) - width + 2)])
            AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(10, len(words))
),
hits AS (
    SELECT found.id, item.id::TEXT AS item_id, unnest(range(found.start, found.start + found.width)) AS word_no
    FROM windows found JOIN windows item USING (passage)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
