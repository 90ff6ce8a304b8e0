SELECT CAST(count_if(delay_category = 'critical') AS BIGINT) AS critical_delays FROM mart_shipment_delays
