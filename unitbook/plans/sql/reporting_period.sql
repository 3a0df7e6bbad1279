WITH runs AS (
    SELECT unnest(generate_series(min(business_date) + 1, max(business_date) + 1,
                                  INTERVAL 1 DAY))::DATE AS run_date
    FROM business_days
)
SELECT run_date, date_trunc('month', max(business_date))::DATE AS period_start,
       max(business_date) AS period_end,
       strftime(max(business_date), '%Y-%m-%d') AS period_end_text,
       strftime(run_date, '%d-%m-%Y') AS report_label
FROM runs JOIN business_days ON business_date < run_date
GROUP BY run_date
