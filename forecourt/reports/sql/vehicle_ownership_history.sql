WITH contacts AS (
    SELECT upper(vin) AS vin, customer_id, day, bool_or(bought) AS is_purchase
    FROM (SELECT vin, customer_id, invoice_date AS day, true AS bought FROM sales_raw
          UNION ALL SELECT vin, customer_id, service_date, false FROM after_sales_raw)
    WHERE vin IS NOT NULL AND customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY 1, 2, 3
), held AS (
    SELECT * FROM contacts
    WINDOW own AS (PARTITION BY vin, customer_id)
    QUALIFY bool_or(is_purchase) OVER own OR count(*) OVER own > 1
), turns AS (
    SELECT *, customer_id IS DISTINCT FROM
              lag(customer_id) OVER (PARTITION BY vin ORDER BY day, customer_id) AS begins
    FROM held
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY vin ORDER BY day, customer_id))::INT AS period_no
    FROM turns
)
SELECT vin, period_no, customer_id, min(day) AS first_contact, max(day) AS last_contact,
       count(*) AS contact_days, bool_or(is_purchase) AS bought_here,
       period_no = max(period_no) OVER (PARTITION BY vin) AS is_current
FROM numbered
GROUP BY vin, period_no, customer_id
