, snap AS (
    SELECT DISTINCT site_no, ticket_no, extract_date, profile_no, session_local,
           regexp_replace(product_label, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product, head_count, gross_minor, outcome,
           withdrawn_local
    FROM ticket_snapshots
), marked AS (
    SELECT *, lag({'a': profile_no, 'b': session_local, 'c': product, 'd': head_count, 'e': gross_minor,
                   'f': outcome, 'g': withdrawn_local}) OVER w AS prev,
           {'a': profile_no, 'b': session_local, 'c': product, 'd': head_count, 'e': gross_minor,
            'f': outcome, 'g': withdrawn_local} AS cur
    FROM snap
    WINDOW w AS (PARTITION BY site_no, ticket_no ORDER BY extract_date, profile_no NULLS FIRST, session_local NULLS FIRST,
                 product NULLS FIRST, head_count NULLS FIRST, gross_minor NULLS FIRST, outcome NULLS FIRST,
                 withdrawn_local NULLS FIRST)
), starts AS (
    SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur
)
SELECT md5('apex|site=' || site_no || '|ticket|' || ticket_no) AS booking_key,
       CAST(row_number() OVER w AS INTEGER) AS version_no, extract_date AS valid_from_date,
       lead(extract_date) OVER w AS valid_to_date, (lead(extract_date) OVER w) IS NULL AS is_current,
       outcome = 'WITHDRAWN' AS is_cancelled, head_count AS party_size,
       CAST(CAST(gross_minor AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS price_gross
FROM starts
WINDOW w AS (PARTITION BY site_no, ticket_no ORDER BY extract_date, profile_no NULLS FIRST, session_local NULLS FIRST,
             product NULLS FIRST, head_count NULLS FIRST, gross_minor NULLS FIRST, outcome NULLS FIRST,
             withdrawn_local NULLS FIRST)
