-- Each request once, with the user that it names, if any.
SELECT DISTINCT
    *, CASE WHEN regexp_full_match(raw_user_id, '[0-9]+') THEN TRY_CAST(raw_user_id AS BIGINT) END AS user_id
FROM lookup_requests
