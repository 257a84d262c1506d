SELECT site_no, ticket_no, booked_at_local, booked_at_utc, activity_start_local, activity_start_utc,
       cancelled_at_local, cancelled_at_utc
FROM tk
