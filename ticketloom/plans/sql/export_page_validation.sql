SELECT page_no, verdict,
    if(verdict = 'ok', len(json_extract(reply, '$.tickets[*]')), NULL) AS ticket_records,
    if(verdict = 'ok', len(json_extract(reply, '$.users[*]')), NULL) AS user_records,
    if(verdict = 'ok', len(json_extract(reply, '$.metric_sets[*]')), NULL) AS metric_records,
    next_page
FROM judged_pages
