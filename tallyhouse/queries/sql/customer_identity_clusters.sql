-- uses: customer_dim
WITH RECURSIVE contacts AS (
    SELECT id, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM customer_dim WHERE email LIKE '%@%'
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customer_dim WHERE length(digits) >= 7
),
stars AS (SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS MATERIALIZED (SELECT id AS a, hub AS b FROM stars UNION SELECT hub, id FROM stars),
reached(id, label) AS (
    SELECT id, id FROM customer_dim
    UNION
    SELECT b, label FROM reached JOIN links ON a = id WHERE label < b
)
SELECT id AS customer_id, min(label) AS identity_id, count(*) OVER (PARTITION BY min(label)) AS member_count
FROM reached
GROUP BY id
