-- First 80 code points of each message, '...' when longer; its length.
SELECT cr_id,
       CASE WHEN custom_message IS NULL OR custom_message = '' THEN NULL
            WHEN length(custom_message) > 80 THEN substring(custom_message, 1, 80) || '...'
            ELSE custom_message END AS preview,
       CAST(COALESCE(length(custom_message), 0) AS INTEGER) AS length
FROM custom_requests
