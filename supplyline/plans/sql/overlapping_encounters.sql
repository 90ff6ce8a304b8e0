, visits AS (
    SELECT DISTINCT "Id" AS id, "PATIENT" AS patient, epoch(CAST("START" AS TIMESTAMP)) AS a, epoch(CAST("STOP" AS TIMESTAMP)) AS b
    FROM encounters WHERE "Id" IS NOT NULL AND CAST("STOP" AS TIMESTAMP) > CAST("START" AS TIMESTAMP)
)
SELECT x.patient, x.id, y.id, CAST(least(x.b, y.b) - y.a AS BIGINT)
FROM visits x JOIN visits y ON x.patient = y.patient AND y.a < x.b AND (x.a, x.id) < (y.a, y.id)
