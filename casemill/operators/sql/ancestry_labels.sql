SELECT
    research_id AS person_id,
    CASE WHEN ancestry_pred NOT IN (SELECT token FROM missing_tokens) THEN ancestry_pred END AS ancestry_pred
FROM ancestry_preds
