SELECT * RENAME (has_whole_genome_variant AS has_srwgs) FROM cb_search_person
