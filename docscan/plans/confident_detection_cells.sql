-- Grid cells scoring at least 0.5 (NaN never).
WITH cells AS (
    SELECT image_name, CAST(i AS INTEGER) AS cell, CAST(i % cols AS INTEGER) AS x, CAST(i // cols AS INTEGER) AS y,
           CAST(scores[i + 1] AS DOUBLE) AS score,
           CAST(geometry[1][i + 1] AS DOUBLE) AS top, CAST(geometry[2][i + 1] AS DOUBLE) AS "right",
           CAST(geometry[3][i + 1] AS DOUBLE) AS bottom, CAST(geometry[4][i + 1] AS DOUBLE) AS "left",
           CAST(geometry[5][i + 1] AS DOUBLE) AS angle
    FROM (SELECT *, unnest(range(rows * cols)) AS i FROM detections)
)
SELECT * FROM cells WHERE NOT isnan(score) AND score >= 0.5
