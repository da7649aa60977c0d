SELECT id AS ticket_id, try_cast(entry ->> '$.id' AS BIGINT) AS field_id,
    -- Within a list or an object, escapes stay as written, so they are hidden from the parser.
    if(json_type(entry, '$.value') IN ('ARRAY', 'OBJECT'),
        replace(try_cast(replace(custom_fields, '\u', '§u') AS JSON) ->> if(
            regexp_matches(custom_fields, '^\s*\['), format('$[{}].value', entry_no - 1), '$.value'
        ), '§u', '\u'),
        entry ->> '$.value') AS field_value
FROM newest_tickets JOIN field_entries USING (seq)
WHERE status IS DISTINCT FROM 'deleted'
    AND json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT') AND field_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, field_id ORDER BY entry_no) = 1
