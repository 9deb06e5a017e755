-- Raw records with their flight date read: null unless it is a valid year-month-day.
SELECT
    *,
    CASE WHEN regexp_full_match(dt_referencia, '\d{4}-\d{1,2}-\d{1,2}')
        THEN try_strptime(dt_referencia, '%Y-%m-%d')::DATE
    END AS flight_date
FROM voos_raw
