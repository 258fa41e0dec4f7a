SELECT * FROM sheet_cells WHERE concat(phenotype_id, phenotype_name) <> ''
