SELECT
    person_id, ancestry, (sex_at_birth = 'Female')::INTEGER AS is_female, age_at_consent,
    v[1] AS pc1, v[2] AS pc2, v[3] AS pc3, v[4] AS pc4, v[5] AS pc5,
    v[6] AS pc6, v[7] AS pc7, v[8] AS pc8, v[9] AS pc9, v[10] AS pc10
FROM base_universe
LEFT JOIN (
    SELECT research_id AS person_id, ancestry_pred AS ancestry, min(pca_features) AS v
    FROM ancestry_preds
    WHERE len(pca_features) = 10 AND len([x FOR x IN pca_features IF isfinite(x)]) = 10
    GROUP BY ALL
) USING (person_id, ancestry)
