-- Every message with its readable members and its status.
WITH texts AS (SELECT *, TRY(decode(payload)) AS text FROM edge_messages),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
members AS (
    SELECT *, [
        CASE
            WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, path) AS BIGINT)
        END
        FOR path IN ['$.user_id_1', '$.user_id_2', '$.timestamp']
    ] AS member
    FROM documents
)
SELECT
    msg_partition, msg_offset, payload,
    epoch_us(broker_ts) // 1000 AS arrived_ms,
    member[1] AS user_id_1, member[2] AS user_id_2, member[3] AS event_ms,
    CASE
        WHEN list_count(member) = 3 THEN 'ok'
        WHEN list_count(member) > 0 THEN 'missing_field'
        WHEN payload IS NULL THEN 'null_value'
        ELSE 'malformed'
    END AS status
FROM members
