-- uses: stop_times_enriched
SELECT trip_id, stop_id, row_number() OVER (ORDER BY trip_id, stop_id)::INT AS row_no, departure_time, stop_name,
       least(count(*) OVER (), 100) AS page_rows, count(*) OVER () AS total_rows
FROM stop_times_enriched
QUALIFY row_no <= 100
