WITH components AS {{psi_detail_base_edges}}
SELECT * FROM {{_psi_summary}}
