WITH homes AS (
    SELECT person_id, site_code
    FROM (SELECT DISTINCT * FROM raw_events WHERE site_code IS NOT NULL)
    GROUP BY person_id, site_code
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, site_code) = 1
)
SELECT
    phenotype_id, site AS site_code,
    count(*) FILTER (status = 1) AS n_cases, count(*) FILTER (status = 0) AS n_controls,
    sum(rate) AS expected_cases, n_cases / nullif(expected_cases, 0) AS case_ratio
FROM (
    SELECT
        phenotype_id, status, coalesce(site_code, 'unknown') AS site,
        avg(status) OVER (PARTITION BY phenotype_id, ancestry, sex_at_birth) AS rate
    FROM statuses JOIN base_universe USING (person_id) LEFT JOIN homes USING (person_id)
    WHERE status IS NOT NULL
)
GROUP BY phenotype_id, site
