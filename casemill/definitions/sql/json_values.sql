-- The last value of each key of each line, unless it is null.
SELECT line_id, key, arg_max(value, id) AS value, arg_max(type, id) AS kind
FROM json_objects, json_each(line_text)
GROUP BY ALL
HAVING kind <> 'NULL'
