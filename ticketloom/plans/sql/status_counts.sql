SELECT * FROM group_counts
