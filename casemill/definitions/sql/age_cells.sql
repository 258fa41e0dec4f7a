SELECT
    row_id, field_name,
    if(regexp_full_match(n.cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(n.cell AS DOUBLE), NULL) AS age,
    if(age IS NULL AND s.cell NOT IN (SELECT token FROM missing_tokens), n.cell, NULL) AS bad_text
FROM single_cells s JOIN normalized_cells n USING (row_id, field_name)
WHERE ends_with(field_name, '_age')
