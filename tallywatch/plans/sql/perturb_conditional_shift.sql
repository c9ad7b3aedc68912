-- The duration, raised by 30% where the balance is above its median.
SELECT id, coalesce(balance > median(balance) OVER (), false) AS above_median,
    duration * if(above_median, 1.3, 1)::DOUBLE AS new_duration
FROM train_contacts
