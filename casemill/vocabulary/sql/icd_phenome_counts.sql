SELECT
    icd_code, ancestry,
    if(n_cases < 20, '<20', n_cases::VARCHAR) AS ncases, if(n_controls < 20, '<20', n_controls::VARCHAR) AS ncontrols
FROM (
    SELECT icd_code, ancestry, count(*) FILTER (is_case) AS n_cases, n_people - count(person_id) AS n_controls
    FROM (
        SELECT icd_code, unnest((SELECT list(DISTINCT ancestry) FROM base_universe)) AS ancestry
        FROM (SELECT DISTINCT icd_code FROM icd_crosswalk WHERE icd_code IS NOT NULL)
    )
    JOIN (SELECT ancestry, count(*) AS n_people FROM base_universe GROUP BY ALL) USING (ancestry)
    LEFT JOIN (
        SELECT icd_code, ancestry, person_id, min(event_date) >= min(dob) AS is_case FROM code_events GROUP BY ALL
    ) USING (icd_code, ancestry)
    GROUP BY icd_code, ancestry, n_people
)
