-- The numerical features, moved by a fifth of their means.
SELECT id,
    age + 0.2 * avg(age) OVER () AS age,
    balance + 0.2 * avg(balance) OVER () AS balance,
    duration + 0.2 * avg(duration) OVER () AS duration,
    campaign + 0.2 * avg(campaign) OVER () AS campaign,
    pdays + 0.2 * avg(pdays) OVER () AS pdays,
    previous + 0.2 * avg(previous) OVER () AS previous
FROM train_contacts
