WITH RECURSIVE contacts AS (
    SELECT customer_id, email AS contact FROM stg_customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM stg_customers
    WHERE contact <> ''
),
links AS (
    SELECT unnest([customer_id, lowest]) AS here, unnest([lowest, customer_id]) AS there
    FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS lowest FROM contacts)
),
-- An id spreads along the links, but only to higher ids.
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM stg_customers
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id WHERE origin < there
)
SELECT customer_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached
GROUP BY customer_id
