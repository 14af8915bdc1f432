WITH lines AS (
    SELECT line_id,
        list_transform(string_split(line_text, '|'), lambda part: nullif(nullif(trim(part, ' '), ''), '.')) AS f,
        list_transform(f, lambda t: if(regexp_full_match(t, '[0-9]+'), t, NULL)) AS digits,
        list_transform(
            f, lambda t: if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?%'), try_cast(t[:-2] AS DOUBLE) / 100, NULL)
        ) AS rates,
        list_transform(
            list_transform(f, lambda t: replace(t, ',', '')),
            lambda t: if(regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?'), try_cast(t AS DOUBLE), NULL)
        ) AS amounts
    FROM portfolio_extract
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), typed AS (
    SELECT line_id, f, {
        customer_id: try_cast(digits[1] AS BIGINT),
        obs_date: if(
            regexp_full_match(f[2], '[0-9]{2}[A-Za-z]{3}[0-9]{4}') AND f[2][6:] <> '0000',
            try_strptime(f[2], '%d%b%Y')::DATE, NULL
        ),
        cohort_quarter: f[3], segment: f[4], industry: f[5], region: f[6],
        rating_grade: try_cast(digits[7] AS BIGINT), predicted_pd: rates[8], default_12m: try_cast(digits[9] AS INT),
        predicted_lgd: rates[10], realized_lgd: rates[11], recovery_months: try_cast(digits[12] AS INT),
        credit_limit: amounts[13], current_drawn: amounts[14], predicted_ccf: rates[15]
    } AS fields
    FROM lines
), judged AS (
    SELECT line_id, fields,
        CASE
            WHEN len(f) <> 15 THEN 'FIELD_COUNT'
            WHEN list_count(f) > list_count(json_extract_string(to_json(fields), '$.*')) THEN 'BAD_VALUE'
            WHEN fields.customer_id IS NULL OR fields.obs_date IS NULL THEN 'MISSING_KEY'
            ELSE 'OK'
        END AS status
    FROM typed
)
SELECT line_id, status, unnest(if(status = 'OK', fields, NULL)) FROM judged
