-- Every cell of the six source tables as text.
SELECT 'condition_occurrence' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM condition_occurrence)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'procedure_occurrence', * FROM (SELECT COLUMNS(*)::VARCHAR FROM procedure_occurrence)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'concept', * FROM (SELECT COLUMNS(*)::VARCHAR FROM concept)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'concept_ancestor', * FROM (SELECT COLUMNS(*)::VARCHAR FROM concept_ancestor)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'concept_relationship', * FROM (SELECT COLUMNS(*)::VARCHAR FROM concept_relationship)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'cb_search_person', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cb_search_person)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
