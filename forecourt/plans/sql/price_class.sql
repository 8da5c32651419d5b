SELECT vin, model, periode, price, class FROM {{plans/priced_sales}}
