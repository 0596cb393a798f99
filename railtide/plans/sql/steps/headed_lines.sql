SELECT *, regexp_replace(arg_min(line_text, line_no) OVER own_file, '^' || chr(65279), '') AS header
FROM feed_lines
WINDOW own_file AS (PARTITION BY feed_id, feed_day, file_name)
QUALIFY line_no > min(line_no) OVER own_file
