SELECT * FROM mart_shipment_delays ORDER BY days_late DESC, order_id
