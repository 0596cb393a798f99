-- Patterns stand in for an XML parser: enough for whole or cut boards and error pages, not for any XML.
SELECT *, regexp_matches(payload, '</passages>\s*$') AS is_board, regexp_matches(payload, '</html>\s*$') AS is_page,
       regexp_extract_all(payload, '(?s)<train>.*?</train>') AS trains
FROM (SELECT DISTINCT * FROM board_polls)
