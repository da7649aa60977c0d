SELECT audience_id, (generate_subscripts(data, 1) - 1)::INTEGER AS contact_no,
    unnest(data, recursive := true)
FROM contact_lists
