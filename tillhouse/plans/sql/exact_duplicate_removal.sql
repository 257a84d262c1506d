SELECT DISTINCT site_no, settle_no, ticket_no, settle_value, settle_local, instrument FROM settlements
