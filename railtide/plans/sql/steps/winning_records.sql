-- uses: accepted_records
SELECT *
FROM accepted_records
QUALIFY row_number() OVER (PARTITION BY table_name, record_key ORDER BY feed_day DESC, feed_id DESC, line_no DESC) = 1
