-- The AUC from the rank sum of the defaults (Mann and Whitney).
(sum(midrank * default_12m) - sum(default_12m) * (sum(default_12m) + 1) / 2)
    / nullif(sum(default_12m) * sum(1 - default_12m), 0)
