-- Every cell read as a comma-separated list.
SELECT row_id, field_name, coalesce(list(item ORDER BY place) FILTER (item <> ''), []) AS items
FROM (
    SELECT
        row_id, field_name, generate_subscripts(parts, 1) AS place,
        regexp_replace(unnest(parts), (SELECT edges FROM white_space), '', 'g') AS item
    FROM (
        SELECT *, string_split(if(cell NOT IN (SELECT token FROM missing_tokens), cell, ''), ',') AS parts
        FROM single_cells
    )
)
GROUP BY ALL
