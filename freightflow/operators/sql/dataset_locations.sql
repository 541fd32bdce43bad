-- Each dataset's locations, with the region of their last two-field line.
SELECT dataset_serial, split_part(line, chr(9), 1) AS location_code,
       arg_max(split_part(line, chr(9), 2), line_id) AS region_code, count(*) AS n_lines
FROM location_lines
WHERE len(string_split(line, chr(9))) = 2
GROUP BY ALL
