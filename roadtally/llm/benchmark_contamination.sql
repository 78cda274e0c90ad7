WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ahead AS (
    SELECT is_item, id, place, least(n_words, 10) AS width,
        list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT is_item, id, line, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), passages AS (
    SELECT id AS item_id, width, words FROM ahead WHERE is_item AND len(words) = width
), hits AS (
    SELECT id, item_id, unnest(range(place, place + passages.width)) AS place
    FROM (SELECT id, place, unnest([words[:n] FOR n IN range(1, len(words) + 1)]) AS words FROM ahead WHERE NOT is_item)
    JOIN passages USING (words)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
