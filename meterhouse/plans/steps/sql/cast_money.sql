SELECT pickup_ts, distance_mi, COLUMNS('_amount$|^extra$|_tax$|_surcharge$|_fee$') FROM trips
