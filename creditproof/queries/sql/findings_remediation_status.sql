WITH dated AS (
    SELECT *, DATE '2026-06-30' AS today, closed_date IS NULL OR closed_date > today AS is_open,
        (finding_date + to_months(CASE severity WHEN 1 THEN 0 WHEN 2 THEN 3 WHEN 3 THEN 6 END))::DATE AS due
    FROM {{_history}}
    WHERE finding_date <= today
)
SELECT model_name, count(*) AS n_findings, count(*) FILTER (is_open) AS n_open,
    count(*) FILTER (is_open AND due < today) AS n_overdue,
    (max(today - due) FILTER (is_open AND due < today))::INT AS max_days_overdue,
    count(*) FILTER (NOT is_open AND closed_date > due) AS n_closed_late,
    min(due) FILTER (is_open AND due >= today) AS next_due_date
FROM dated
GROUP BY model_name
