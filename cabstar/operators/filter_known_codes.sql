SELECT * FROM trip_records WHERE VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6)
