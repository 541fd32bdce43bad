-- Order lines with their fields, and the reason why they are malformed or null.
SELECT *, string_split(line, chr(9)) AS fields,
       CASE
           WHEN NOT regexp_full_match(line, '\w+\t\w+\t\d+\t[\w,]*\t[\d,;]+') THEN 'bad_grammar'
           WHEN len([n FOR n IN regexp_split_to_array(fields[3] || ',' || fields[5], '[,;]')
                     IF try_cast(n AS BIGINT) IS NULL]) > 0 THEN 'bad_number'
           WHEN list_min([len(string_split(p, ',')) FOR p IN string_split(fields[5], ';')]) < 4
               THEN 'short_package'
       END AS reason
FROM order_lines
