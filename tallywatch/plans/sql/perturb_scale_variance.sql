-- The numerical features, spread half as wide again around their means.
SELECT id,
    (age - avg(age) OVER ()) * 1.5 + avg(age) OVER () AS age,
    (balance - avg(balance) OVER ()) * 1.5 + avg(balance) OVER () AS balance,
    (duration - avg(duration) OVER ()) * 1.5 + avg(duration) OVER () AS duration,
    (campaign - avg(campaign) OVER ()) * 1.5 + avg(campaign) OVER () AS campaign,
    (pdays - avg(pdays) OVER ()) * 1.5 + avg(pdays) OVER () AS pdays,
    (previous - avg(previous) OVER ()) * 1.5 + avg(previous) OVER () AS previous
FROM train_contacts
