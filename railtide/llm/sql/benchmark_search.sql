WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, count(*) AS n_terms FROM occurrences
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT n_documents FROM corpus) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM frequencies GROUP BY term
), norms AS (
    SELECT doc_id, 10 + (90 * count(*) * (SELECT n_documents FROM corpus)) // (SELECT n_terms FROM corpus) AS norm
    FROM occurrences GROUP BY doc_id
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM asked JOIN frequencies USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
