-- The lines that are one strict JSON object. DuckDB also takes NaN, Infinity and trailing commas.
SELECT line_id, line_text
FROM definition_lines
WHERE regexp_matches(line_text, '^[ \t\r\n]*\{') AND json_valid(line_text)
    AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
