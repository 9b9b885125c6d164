WITH RECURSIVE named AS (
    SELECT
        citizen_id,
        lower(regexp_replace(contact_email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS email,
        regexp_replace(contact_phone, '\D', '', 'g') AS phone
    FROM stored_requests
    WHERE citizen_id <> 'CIU-00000000'
),
uses AS (
    FROM (
        SELECT citizen_id, email AS contact FROM named WHERE email LIKE '%@%'
        UNION
        SELECT citizen_id, phone FROM named WHERE length(phone) = 9
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
),
reached AS (
    SELECT DISTINCT citizen_id, citizen_id AS origin FROM named
    UNION
    SELECT b.citizen_id, origin
    FROM reached JOIN uses AS a USING (citizen_id) JOIN uses AS b USING (contact)
)
SELECT
    citizen_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(count(*)) OVER (PARTITION BY group_id)::BIGINT AS group_requests
FROM named
JOIN (SELECT citizen_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (citizen_id)
GROUP BY citizen_id, group_id
