SELECT ticket_id, custom_fields, tier FROM measured
