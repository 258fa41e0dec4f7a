SELECT row_no, phenotype_id, ancestry FROM phenotype_counts
