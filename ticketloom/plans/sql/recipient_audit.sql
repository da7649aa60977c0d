SELECT audience_id, count(kind) AS contacts,
    count(*) FILTER (kind = 'invalid') AS invalid_contacts,
    count(*) FILTER (kind = 'unsubscribed') AS unsubscribed_contacts,
    count(*) FILTER (kind = 'repeated') AS repeated_contacts,
    count(*) FILTER (kind = 'reachable') AS reachable_addresses
FROM contact_lists
LEFT JOIN (
    SELECT audience_id, lower(trim(contact.email, ' ')) AS address,
        CASE
            WHEN regexp_full_match(address, '[^@\s]+@[^@\s]+\.[^@\s]+') IS NOT TRUE THEN 'invalid'
            WHEN bool_or(contact.unsubscribed) OVER same_address THEN 'unsubscribed'
            WHEN row_number() OVER same_address > 1 THEN 'repeated'
            ELSE 'reachable'
        END AS kind
    FROM (SELECT audience_id, unnest(data) AS contact FROM contact_lists)
    WINDOW same_address AS (PARTITION BY audience_id, address)
) USING (audience_id)
GROUP BY audience_id
