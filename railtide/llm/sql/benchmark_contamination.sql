WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), starts AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), hits AS (
    SELECT document.id, item.id AS item_id, unnest(range(document.place, document.place + len(item.ahead))) AS place
    FROM (FROM starts WHERE NOT is_item) document
    JOIN (FROM starts WHERE is_item AND len(ahead) = least(n_words, 10)) item USING (word)
    WHERE document.ahead[:len(item.ahead)] = item.ahead
)
SELECT id AS doc_id, coalesce(any_value(len(words)), 0) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
