SELECT movement_key, reservation_key, payment_type, amount, currency, method FROM mv
