SELECT request_id, user_id, CASE
    WHEN user_id IS NOT NULL THEN 'ok'
    WHEN coalesce(raw_user_id, '') = '' THEN 'missing'
    WHEN regexp_full_match(raw_user_id, '[0-9]+') THEN 'too_large'
    ELSE 'not_digits'
END AS status
FROM checked_requests
