SELECT ['month_payment', 'month', 'payment', 'total'][grouping(pickup_month, payment_type) + 1] AS grain,
       pickup_month,
       payment_type::BIGINT AS payment_type,
       count(*) AS trips,
       coalesce(sum(COLUMNS('_amount$|^extra$|_tax$|_surcharge$|_fee$')), 0)::DECIMAL(20, 2)
FROM (SELECT *, month(pickup_date)::INT AS pickup_month FROM trips)
GROUP BY CUBE (pickup_month, payment_type)
HAVING count(*) > 0
