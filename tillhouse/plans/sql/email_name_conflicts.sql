SELECT email, count(DISTINCT {'f': lower(regexp_replace(first_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
                              'l': lower(regexp_replace(last_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'))}) AS names,
       count(*) AS records
FROM dim_customer WHERE email IS NOT NULL
GROUP BY email
HAVING names > 1
