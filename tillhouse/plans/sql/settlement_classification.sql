SELECT site_no, settle_no, ticket_no, payment_type, amount, currency, method FROM se
