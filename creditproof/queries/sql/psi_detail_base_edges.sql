WITH binned AS {{_base_edge_bins}}
SELECT * FROM {{_psi_components}}
