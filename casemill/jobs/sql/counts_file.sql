SELECT * FROM masked_counts
