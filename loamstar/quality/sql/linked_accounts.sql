WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM users
    UNION ALL SELECT id, 'token', fcm_token FROM users
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE trim(contact, ' ') != '' AND contact != '-'
), reached AS (
    SELECT id AS user_id, id AS other FROM users
    UNION
    SELECT user_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT user_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached
GROUP BY user_id
