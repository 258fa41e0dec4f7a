WITH facts AS (
    SELECT
        line_id,
        any_value(value ->> '$') FILTER (key = 'phenotype_id' AND is_name) AS id,
        bool_or(key = 'phenotype_name' AND is_name) AS has_name,
        bool_or(regexp_full_match(key, '(universe|case|(universe|case|ctrl)\.excl)\.(cond|proc)') AND NOT is_ids
            OR regexp_full_match(key, '(universe|case|(universe|case|ctrl)\.excl)\.cond\.icd') AND NOT is_codes
        ) AS bad_list,
        bool_or(key IN ('case.min.age', 'case.max.age') AND kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS bad_age
    FROM (
        SELECT
            *,
            kind = 'VARCHAR' OR regexp_full_match(value, '-?\d+') AS is_name,
            kind = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]')) AS is_codes,
            regexp_full_match(value, '\[[-\d,]*\]')
                AND len([x FOR x IN regexp_extract_all(value, '[-\d]+') IF TRY_CAST(x AS BIGINT) IS NULL]) = 0 AS is_ids
        FROM json_values
    )
    GROUP BY line_id
), graded AS (
    SELECT
        file_name, line_id,
        translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        CASE
            WHEN line_id NOT IN (SELECT line_id FROM json_objects) THEN 'not_object'
            WHEN id IS NULL THEN 'missing_id'
            WHEN NOT has_name THEN 'missing_name'
            WHEN bad_list THEN 'bad_list'
            WHEN bad_age THEN 'bad_age'
        END AS problem
    FROM definition_lines LEFT JOIN facts USING (line_id)
    WHERE regexp_replace(line_text, (SELECT edges FROM white_space), '', 'g') <> ''
)
SELECT file_name, line_id, problem FROM graded WHERE problem IS NOT NULL
UNION ALL
SELECT file_name, line_id, 'taken_id' FROM graded WHERE problem IS NULL
QUALIFY folded = 'person_id' OR row_number() OVER (PARTITION BY file_name, folded ORDER BY line_id) > 1
UNION ALL
SELECT file_name, min(line_id), 'no_definitions' FROM definition_lines ANTI JOIN graded USING (file_name) GROUP BY ALL
