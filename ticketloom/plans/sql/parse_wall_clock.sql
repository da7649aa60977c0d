SELECT seq, m.solved_at, v.solved_at AS wall_clock
FROM metric_set_versions m JOIN metric_values v USING (seq)
