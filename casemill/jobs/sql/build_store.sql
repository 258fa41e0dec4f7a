SELECT *, n_rows AS n_tsv_rows FROM stored_tables
