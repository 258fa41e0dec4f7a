SELECT row_id, field_name, nullif(regexp_replace(cell, (SELECT edges FROM white_space), '', 'g'), '') AS cell
FROM single_cells
