SELECT row_id, field_name, if(bad_item IS NULL, TRY_CAST(items AS BIGINT[]), NULL) AS concept_ids, bad_item
FROM (
    SELECT *, [x FOR x IN items IF NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL][1] AS bad_item
    FROM cell_items
    WHERE regexp_matches(field_name, '_(cond|proc)$')
)
