SELECT site_no, ticket_no, CAST(price_major AS DECIMAL(12,2)) AS price_gross FROM tk
