SELECT table_name, true AS is_header, header AS record_text FROM store_headers
UNION ALL
SELECT table_name, false, array_to_string(
    [if(regexp_matches(x, '[\t"\r\n]'), '"' || replace(x, '"', '""') || '"', coalesce(x, '')) FOR x IN fields], chr(9))
FROM stored_rows
