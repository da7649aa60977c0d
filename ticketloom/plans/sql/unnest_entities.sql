SELECT page_no, entity, record_no, record ->> '$.id' AS id FROM page_records
