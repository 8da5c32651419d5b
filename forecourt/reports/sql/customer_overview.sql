WITH purchases AS (
    SELECT customer_id, count(DISTINCT upper(vin)) AS bought, sum(price)::BIGINT AS spent,
           min(invoice_date) AS first_purchase
    FROM {{plans/priced_sales}} GROUP BY customer_id
), workshop AS (
    SELECT customer_id, count(DISTINCT upper(service_ticket)) AS tickets,
           max(service_date) AS last_service
    FROM after_sales_raw GROUP BY customer_id
)
SELECT customer_id, customer_name, city, coalesce(bought, 0) AS vehicles_bought,
       coalesce(spent, 0) AS total_spent, first_purchase, coalesce(tickets, 0) AS visits, last_service
FROM (SELECT DISTINCT id AS customer_id FROM customers_raw WHERE id IS NOT NULL)
LEFT JOIN {{plans/customer_names}} USING (customer_id)
LEFT JOIN {{plans/latest_address}} USING (customer_id)
LEFT JOIN purchases USING (customer_id)
LEFT JOIN workshop USING (customer_id)
