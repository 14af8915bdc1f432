WITH cases AS (
    SELECT DISTINCT default_id, upper(trim(outcome, ' ')) AS ending,
        coalesce(closed_date <= DATE '2026-06-30', false) AS is_closed,
        greatest(date_diff('month', default_date, if(is_closed, closed_date, DATE '2026-06-30')), 0)::INT AS age
    FROM default_register
    WHERE default_date <= DATE '2026-06-30'
), hazards AS (
    SELECT m.age, count(*) AS n_at_risk, count(*) FILTER (is_closed AND c.age = m.age) AS n_closed,
        count(*) FILTER (is_closed AND c.age = m.age AND ending = 'CURED') / n_at_risk AS cured,
        count(*) FILTER (is_closed AND c.age = m.age AND ending = 'SETTLED') / n_at_risk AS settled,
        count(*) FILTER (is_closed AND c.age = m.age AND ending = 'WRITTEN_OFF') / n_at_risk AS written_off
    FROM (SELECT DISTINCT age FROM cases) m JOIN cases c ON c.age >= m.age
    GROUP BY m.age
), months AS (
    SELECT *, coalesce(product(1 - n_closed / n_at_risk) OVER earlier, 1) AS open_before
    FROM hazards
    WINDOW earlier AS (ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT age AS months_since_default, n_at_risk, n_closed, open_before * (1 - n_closed / n_at_risk) AS share_open,
    sum(open_before * cured) OVER so_far AS share_cured, sum(open_before * settled) OVER so_far AS share_settled,
    sum(open_before * written_off) OVER so_far AS share_written_off
FROM months
WINDOW so_far AS (ORDER BY age)
