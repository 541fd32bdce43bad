SELECT result_serial, line_no, line
FROM (
    SELECT result_serial, len(pieces) AS n_pieces, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line
    FROM (SELECT result_serial, string_split(body, chr(10)) AS pieces FROM result_files)
)
WHERE line_no < n_pieces OR line <> ''
