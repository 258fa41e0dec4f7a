SELECT
    phenotype_id, ancestry,
    if(n_cases < 20, '<20', n_cases::VARCHAR) AS ncases,
    if(n_controls < 20, '<20', n_controls::VARCHAR) AS ncontrols
FROM ancestry_counts
