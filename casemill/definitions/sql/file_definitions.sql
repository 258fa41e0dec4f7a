SELECT
    file_name, line_id, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS definition_no,
    any_value(value) FILTER (key = 'phenotype_id') ->> '$' AS phenotype_id,
    any_value(value) FILTER (key = 'phenotype_name') ->> '$' AS phenotype_name,
    coalesce(any_value(value) FILTER (key = 'universe.cond'), '[]')::BIGINT[] AS universe_cond,
    coalesce(any_value(value) FILTER (key = 'universe.cond.icd'), '[]') ->> '$[*]' AS universe_cond_icd,
    coalesce(any_value(value) FILTER (key = 'universe.proc'), '[]')::BIGINT[] AS universe_proc,
    coalesce(any_value(value) FILTER (key = 'universe.excl.cond'), '[]')::BIGINT[] AS universe_excl_cond,
    coalesce(any_value(value) FILTER (key = 'universe.excl.cond.icd'), '[]') ->> '$[*]' AS universe_excl_cond_icd,
    coalesce(any_value(value) FILTER (key = 'universe.excl.proc'), '[]')::BIGINT[] AS universe_excl_proc,
    coalesce(any_value(value) FILTER (key = 'case.cond'), '[]')::BIGINT[] AS case_cond,
    coalesce(any_value(value) FILTER (key = 'case.cond.icd'), '[]') ->> '$[*]' AS case_cond_icd,
    coalesce(any_value(value) FILTER (key = 'case.proc'), '[]')::BIGINT[] AS case_proc,
    coalesce(any_value(value) FILTER (key = 'case.excl.cond'), '[]')::BIGINT[] AS case_excl_cond,
    coalesce(any_value(value) FILTER (key = 'case.excl.cond.icd'), '[]') ->> '$[*]' AS case_excl_cond_icd,
    coalesce(any_value(value) FILTER (key = 'case.excl.proc'), '[]')::BIGINT[] AS case_excl_proc,
    (any_value(value) FILTER (key = 'case.min.age'))::DOUBLE AS case_min_age,
    (any_value(value) FILTER (key = 'case.max.age'))::DOUBLE AS case_max_age,
    coalesce(any_value(value) FILTER (key = 'ctrl.excl.cond'), '[]')::BIGINT[] AS ctrl_excl_cond,
    coalesce(any_value(value) FILTER (key = 'ctrl.excl.cond.icd'), '[]') ->> '$[*]' AS ctrl_excl_cond_icd,
    coalesce(any_value(value) FILTER (key = 'ctrl.excl.proc'), '[]')::BIGINT[] AS ctrl_excl_proc
FROM definition_lines ANTI JOIN definition_file_errors USING (file_name) JOIN json_values USING (line_id)
GROUP BY file_name, line_id
