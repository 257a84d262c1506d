, req AS (
    SELECT DISTINCT lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS e FROM erasure_requests
)
SELECT c.customer_key, r.e IS NOT NULL AS erased,
       CASE WHEN r.e IS NULL THEN c.email END AS email,
       CASE WHEN r.e IS NULL THEN c.first_name END AS first_name,
       CASE WHEN r.e IS NULL THEN c.last_name END AS last_name,
       CASE WHEN r.e IS NULL THEN c.person_key ELSE md5('unmatched|' || c.customer_key) END AS person_key
FROM dim_customer c LEFT JOIN req r ON r.e = c.email
