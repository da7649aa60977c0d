SELECT page_no, next_page,
    CASE
        WHEN coalesce(next_page, '') = '' THEN 'end'
        WHEN next_page = url THEN 'stuck'
        WHEN answer IS NOT NULL THEN 'followed'
        ELSE 'gap'
    END AS link_state,
    if(link_state = 'followed', answer, NULL) AS next_page_no,
    if(link_state IN ('followed', 'gap'), failures, 0) AS failed_fetches
FROM (
    SELECT p.page_no, p.url, p.next_page,
        min(later.page_no) FILTER (later.verdict = 'ok') AS answer,
        count(*) FILTER (later.verdict <> 'ok') AS failures
    FROM judged_pages p
    LEFT JOIN judged_pages later ON later.url = p.next_page AND later.page_no > p.page_no
    WHERE p.verdict = 'ok'
    GROUP BY ALL
)
