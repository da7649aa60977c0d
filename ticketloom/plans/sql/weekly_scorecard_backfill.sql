SELECT report_end, label AS name, * EXCLUDE (report_end, section, label)
FROM quality WHERE section = 'agent' AND report_end = date_trunc('week', report_end)
