SELECT * FROM newest_metric_sets
