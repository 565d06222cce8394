SELECT reading_id, wearer_id, ts,
    CASE WHEN coalesce(trim(ts_text, ' '), '') = '' THEN 'missing' WHEN ts IS NULL THEN 'invalid' ELSE 'parsed' END
        AS parse_status
FROM {{mixed_rows}}
