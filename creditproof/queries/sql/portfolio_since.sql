SELECT * FROM raw_portfolio WHERE year(obs_date) >= 2020
