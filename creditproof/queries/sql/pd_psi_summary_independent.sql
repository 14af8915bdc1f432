WITH components AS {{psi_detail_independent}}
SELECT * FROM {{_psi_summary}}
