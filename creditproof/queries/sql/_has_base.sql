-- Whether the base year is large enough to compare with.
SELECT count(*) >= 100 FROM raw_portfolio WHERE year(obs_date) = 2021
