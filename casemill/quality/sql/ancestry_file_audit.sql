SELECT
    person_id,
    CASE
        WHEN p.person_id IS NULL THEN 'unknown_person'
        WHEN len(found) > 1 THEN 'conflict'
        WHEN n > 0 AND found IS NULL THEN 'no_label'
        WHEN n > 1 THEN 'repeated'
        WHEN n IS NULL AND has_whole_genome_variant = 1 THEN 'absent'
    END AS finding,
    coalesce(n, 0) AS n_rows, coalesce(list_sort(found), []) AS labels
FROM cb_search_person p
FULL JOIN (
    SELECT person_id, count(*) AS n, list(DISTINCT ancestry_pred) FILTER (ancestry_pred IS NOT NULL) AS found
    FROM ancestry_labels
    WHERE person_id IS NOT NULL
    GROUP BY ALL
) USING (person_id)
WHERE finding IS NOT NULL
