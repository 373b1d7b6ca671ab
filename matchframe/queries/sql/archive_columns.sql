-- uses: result_file_lines
SELECT column_name, count(*) FILTER (line_no = 1) AS files,
       min(list_position(header, column_name)) AS first_place,
       max(list_position(header, column_name)) AS last_place,
       count(fields[list_position(header, column_name)]) FILTER (line_no > 1) AS filled,
       (SELECT count(*) FROM result_file_lines WHERE line_no > 1) - filled AS missing
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM result_file_lines)
WHERE column_name <> ''
GROUP BY column_name
