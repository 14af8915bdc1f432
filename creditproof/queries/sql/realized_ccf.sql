SELECT record_id, facility_id, undrawn, realized_ccf, ead_predicted, ead_realized FROM {{_drawdowns}}
